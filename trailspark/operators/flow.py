"""A small neural flow on (type code, day offset) states, fitted and applied on Spark executors.

The flow is the ODE ``dx/dt = f(x)`` with ``f`` a 2-30-30-2 tanh network (1,082 parameters),
integrated from t = 0 to 1 with fixed-step Runge-Kutta 4, so a state's result does not depend on
which batch it is in. Training minimises the mean squared distance between x(1) and x(0) with
full-batch Adam; the objective makes the flow close to the identity,
so generated events stay independent draws from the segment's moments.

The loss depends on a state only through its (type code, day offset) value, so training runs on
the distinct states with their counts as weights (:func:`trailspark.operators.synthesis.flow_training_states`):
at most types x days rows per segment, whatever the number of events. Segments train in parallel,
one task each (``groupBy(segment).applyInPandas``); applying the flow is an Arrow-batched
``mapInPandas`` with the small model table shipped to every task.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = 30
#: States whose loss is computed at once; their activations fit in a core's cache.
BLOCK_STATES = 1024
#: Partitions that the segments are dealt into for training: so many that two rarely share one.
TRAINING_PARTITIONS = 256
LAYER_SHAPES = [(HIDDEN, 2), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN,), (2, HIDDEN), (2,)]
N_PARAMS = sum(int(np.prod(s)) for s in LAYER_SHAPES)
MODEL_SCHEMA = (
    "use_case string, target int, n_states long, n_rows long, epochs int, learning_rate double, "
    "rk4_steps int, weights array<double>, loss_history array<double>, final_loss double"
)


def init_params(seed: int) -> list[np.ndarray]:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) for each layer's weights and bias."""
    rng = np.random.default_rng(seed)
    params = []
    for w_shape, b_shape in zip(LAYER_SHAPES[0::2], LAYER_SHAPES[1::2]):
        bound = 1.0 / np.sqrt(w_shape[1])
        params.append(rng.uniform(-bound, bound, size=w_shape))
        params.append(rng.uniform(-bound, bound, size=b_shape))
    return params


def flatten(params: list[np.ndarray]) -> list[float]:
    return np.concatenate([p.ravel() for p in params]).astype(float).tolist()


def unflatten(flat) -> list[np.ndarray]:
    flat = np.asarray(flat, dtype=float)
    out, i = [], 0
    for shape in LAYER_SHAPES:
        n = int(np.prod(shape))
        out.append(flat[i:i + n].reshape(shape))
        i += n
    return out


def tanh(x: np.ndarray) -> np.ndarray:
    """As ``np.tanh`` to double precision, from one exponential and in half the time."""
    with np.errstate(over="ignore"):
        return 1.0 - 2.0 / (np.exp(2.0 * x) + 1.0)


def field(params, x):
    """f(x) and the activations needed for its vector-Jacobian product."""
    w1, b1, w2, b2, w3, b3 = params
    h1 = tanh(x @ w1.T + b1)
    h2 = tanh(h1 @ w2.T + b2)
    return h2 @ w3.T + b3, (x, h1, h2)


def field_vjp(params, cache, g):
    """Given upstream gradient g of f(x): gradients for x and for the parameters."""
    w1, _, w2, _, w3, _ = params
    x, h1, h2 = cache
    dw3 = g.T @ h2
    db3 = g.sum(0)
    a2 = (g @ w3) * (1.0 - h2 ** 2)
    dw2 = a2.T @ h1
    db2 = a2.sum(0)
    a1 = (a2 @ w2) * (1.0 - h1 ** 2)
    dw1 = a1.T @ x
    db1 = a1.sum(0)
    return a1 @ w1, [dw1, db1, dw2, db2, dw3, db3]


def integrate(params, x0, steps: int, keep: bool = False):
    """RK4 from t = 0 to 1; with ``keep`` also the per-stage caches for backpropagation."""
    h = 1.0 / steps
    x = x0
    tape = []
    for _ in range(steps):
        k1, c1 = field(params, x)
        k2, c2 = field(params, x + 0.5 * h * k1)
        k3, c3 = field(params, x + 0.5 * h * k2)
        k4, c4 = field(params, x + h * k3)
        if keep:
            tape.append((c1, c2, c3, c4))
        x = x + (h / 6.0) * (k1 + 2 * k2 + 2 * k3 + k4)
    return x, tape


def loss_and_grad(params, x0, weights, steps: int):
    """Weighted mean squared error between x(1) and x(0), and its gradient by reverse mode."""
    total = weights.sum() * x0.shape[1]
    loss, grads = 0.0, [np.zeros_like(p) for p in params]
    for start in range(0, len(x0), BLOCK_STATES):
        block = slice(start, start + BLOCK_STATES)
        part, part_grads = _block_loss_and_grad(params, x0[block], weights[block], total, steps)
        loss, grads = loss + part, [a + b for a, b in zip(grads, part_grads)]
    return loss, grads


def _block_loss_and_grad(params, x0, weights, total: float, steps: int):
    """What a block of states adds to the loss and its gradient."""
    x1, tape = integrate(params, x0, steps, keep=True)
    diff = x1 - x0
    loss = float((weights[:, None] * diff ** 2).sum() / total)
    gx = 2.0 * weights[:, None] * diff / total
    grads = [np.zeros_like(p) for p in params]
    h = 1.0 / steps
    for c1, c2, c3, c4 in reversed(tape):
        gk4 = (h / 6.0) * gx
        gk3 = (h / 3.0) * gx
        gk2 = (h / 3.0) * gx
        gk1 = (h / 6.0) * gx
        gnext = gx.copy()
        dz, pg = field_vjp(params, c4, gk4)
        grads = [a + b for a, b in zip(grads, pg)]
        gnext += dz
        gk3 = gk3 + h * dz
        dz, pg = field_vjp(params, c3, gk3)
        grads = [a + b for a, b in zip(grads, pg)]
        gnext += dz
        gk2 = gk2 + 0.5 * h * dz
        dz, pg = field_vjp(params, c2, gk2)
        grads = [a + b for a, b in zip(grads, pg)]
        gnext += dz
        gk1 = gk1 + 0.5 * h * dz
        dz, pg = field_vjp(params, c1, gk1)
        grads = [a + b for a, b in zip(grads, pg)]
        gnext += dz
        gx = gnext
    return loss, grads


def fit(x0: np.ndarray, weights: np.ndarray, epochs: int = 300, lr: float = 0.005, steps: int = 2,
        seed: int = 42, report_every: int = 10):
    """Full-batch Adam; returns the parameters and the loss every ``report_every`` epochs."""
    params = init_params(seed)
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    b1, b2, eps = 0.9, 0.999, 1e-8
    history = []
    loss = float("nan")
    for epoch in range(1, epochs + 1):
        loss, grads = loss_and_grad(params, x0, weights, steps)
        for i, g in enumerate(grads):
            m[i] = b1 * m[i] + (1 - b1) * g
            v[i] = b2 * v[i] + (1 - b2) * g * g
            mhat = m[i] / (1 - b1 ** epoch)
            vhat = v[i] / (1 - b2 ** epoch)
            params[i] = params[i] - lr * mhat / (np.sqrt(vhat) + eps)
        if epoch % report_every == 0 or epoch == 1:
            history.append(loss)
    final, _ = loss_and_grad(params, x0, weights, steps)
    return params, history, final


def fit_event_flow(states: DataFrame, epochs: int = 300, lr: float = 0.005, steps: int = 2,
                   seed: int = 42) -> DataFrame:
    """One fitted model per segment from weighted (type_code, day_offset) states."""

    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        x0 = pdf[["type_code", "day_offset"]].to_numpy(dtype=float)
        w = pdf["weight"].to_numpy(dtype=float)
        params, history, final = fit(x0, w, epochs, lr, steps, seed)
        return pd.DataFrame([{
            "use_case": pdf["use_case"].iloc[0], "target": int(pdf["target"].iloc[0]),
            "n_states": len(pdf), "n_rows": int(w.sum()), "epochs": epochs, "learning_rate": lr,
            "rk4_steps": steps, "weights": flatten(params), "loss_history": history, "final_loss": final,
        }])

    cols = states.select("use_case", "target", "type_code", "day_offset", "weight")
    # States are few bytes but much work. With a number given, Spark doesn't merge small partitions into one task.
    cols = cols.repartition(TRAINING_PARTITIONS, "use_case", "target")
    return cols.groupBy("use_case", "target").applyInPandas(train, MODEL_SCHEMA)


def identity_models(segments: DataFrame) -> DataFrame:
    """Models whose field is zero everywhere: the flow leaves every state where it is."""
    zeros = [0.0] * N_PARAMS
    return segments.select("use_case", "target").distinct().select(
        "use_case", "target", F.lit(0).cast("long").alias("n_states"), F.lit(0).cast("long").alias("n_rows"),
        F.lit(0).alias("epochs"), F.lit(0.0).alias("learning_rate"), F.lit(1).alias("rk4_steps"),
        F.array(*[F.lit(z) for z in zeros]).alias("weights"),
        F.array().cast("array<double>").alias("loss_history"), F.lit(0.0).alias("final_loss"),
    )


def apply_event_flow(states: DataFrame, models: DataFrame) -> DataFrame:
    """Move every (x, t) state along its segment's flow from time 0 to 1.

    The model table has one row per segment (about 9 KB each); it is collected once and shipped
    with the task closure, and states stream through in Arrow batches.
    """
    table = {(r["use_case"], int(r["target"])): (json.dumps(list(r["weights"])), int(r["rk4_steps"]))
             for r in models.select("use_case", "target", "weights", "rk4_steps").collect()}
    schema = states.schema

    def move(batches):
        cache = {}
        for pdf in batches:
            if pdf.empty:
                yield pdf
                continue
            out = []
            for (uc, tgt), part in pdf.groupby(["use_case", "target"], sort=False):
                key = (uc, int(tgt))
                if key not in table:
                    out.append(part)
                    continue
                if key not in cache:
                    flat, steps = table[key]
                    cache[key] = (unflatten(json.loads(flat)), steps)
                params, steps = cache[key]
                x0 = part[["x", "t"]].to_numpy(dtype=float)
                x1, _ = integrate(params, x0, steps)
                part = part.copy()
                part["x"] = x1[:, 0]
                part["t"] = x1[:, 1]
                out.append(part)
            yield pd.concat(out)

    return states.mapInPandas(move, schema)
