"""DuckDB reference SQL shared by the event jobs' tests.

``DEDUPED_EVENTS_CTE`` states the event preparation in plain SQL over a ``touchpoints`` view:
latest delivery per event, trimmed lower-case types, journey keys. Query-specific SQL appends
its own ``SELECT`` after it.
"""

JOURNEY_KEY_SQL = """CASE use_case
      WHEN 'telesales' THEN CAST(company_id AS VARCHAR) || '_' || CAST(telesales_campaign_id AS VARCHAR)
      WHEN 'print' THEN CAST(person_id AS VARCHAR) || '_' || CAST(campaign_id AS VARCHAR)
      WHEN 'webinar' THEN primary_key END"""

DEDUPED_EVENTS_CTE = f"""
WITH ranked_deliveries AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingested_at DESC NULLS LAST, event_ts ASC NULLS LAST, event_type ASC NULLS LAST,
             amount_net ASC NULLS LAST, target ASC NULLS LAST, use_case, company_id,
             telesales_campaign_id, person_id, campaign_id, primary_key) AS delivery_rank
  FROM touchpoints),
deduped AS (
  SELECT event_id, use_case, lower(trim(event_type)) AS event_type, event_ts, amount_net, target,
         company_id, telesales_campaign_id, person_id, campaign_id, primary_key, ingested_at,
         {JOURNEY_KEY_SQL} AS journey_key
  FROM ranked_deliveries WHERE delivery_rank = 1),
ev AS (SELECT * FROM deduped WHERE journey_key IS NOT NULL),
ev_next AS (
  SELECT *, lead(event_type) OVER (PARTITION BY use_case, journey_key
                                   ORDER BY event_ts ASC NULLS LAST, event_id) AS next_event_type
  FROM ev)
"""

COHORT_EVENTS_CTE = f"""
WITH keyed AS (SELECT *, {JOURNEY_KEY_SQL} AS journey_key FROM touchpoints),
cohort_rows AS (
  SELECT * FROM keyed k
  WHERE EXISTS (SELECT 1 FROM cohort_members c
                WHERE c.use_case = k.use_case AND c.journey_key = k.journey_key))
"""
