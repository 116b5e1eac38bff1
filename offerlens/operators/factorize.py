"""Distributed training of the low-rank yield model.

The observed cells are split into blocks by a hash of the user id; a block
holds whole users, and since a user has at most one cell per offer, block
sizes are bounded by the cell budget per block however skewed the log is.
Each block is one row of a state table (its users, its cells and its user
factors), so training is a narrow ``mapInArrow`` over the state: no shuffle
and no join.  Offer factors are bounded by the catalogue; they travel with
the task closure, and one small Spark aggregation brings the blocks' versions
together.

Two solvers share this layout:

- ``sgd``: for each cell in (user, offer) order, with error
  ``e = y - p.q``, add ``2 * rate * e * q`` to ``p`` and then
  ``2 * rate * e * p`` to ``q`` using the new ``p``.  Each block runs a few
  epochs on its own copy of the offer factors; then every offer's copies are
  averaged, weighted by the block's cells of that offer.  An average moves no
  further than its parts, so more blocks never overshoot.
- ``als``: alternating least squares on squared error plus ``reg`` times the
  squared factor norms.  The user step is local to each block; the offer
  step sums each block's normal equations and solves one small system per
  offer.

Every epoch's sum of squared errors is recorded (between averages, at the
blocks' own copies); a non-finite value marks the run as diverged and stops its
updates.  Starting factors are seeded hashes of the ids, and blocks follow from
the number of cells alone, so a seed gives the same model whatever the input
partitioning.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.operators.scoring import collect_offers
from offerlens.sources import storage

STATE_SCHEMA = T.StructType(
    [
        T.StructField("config", T.IntegerType()),
        T.StructField("block", T.IntegerType()),
        T.StructField("user_ids", T.ArrayType(T.StringType())),
        T.StructField("cell_user", T.ArrayType(T.IntegerType())),
        T.StructField("cell_offer", T.ArrayType(T.IntegerType())),
        T.StructField("cell_yield", T.ArrayType(T.DoubleType())),
        T.StructField("user_factors", T.ArrayType(T.DoubleType())),
        T.StructField("diverged", T.BooleanType()),
    ]
)

ROUND_SCHEMA = T.StructType(
    list(STATE_SCHEMA.fields)
    + [
        T.StructField("n_cells", T.LongType()),
        T.StructField("sse_start", T.DoubleType()),
        T.StructField("sse_local", T.ArrayType(T.DoubleType())),
        T.StructField("offer_delta", T.ArrayType(T.DoubleType())),
        T.StructField("offer_ata", T.ArrayType(T.DoubleType())),
        T.StructField("offer_atb", T.ArrayType(T.DoubleType())),
    ]
)

STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]

# Blocks that one task trains at a time; bounds its memory.
BLOCKS_PER_TASK = 32


@dataclass(frozen=True)
class Config:
    """One training configuration."""

    k: int = 35
    rate: float = 0.0002
    solver: str = "sgd"
    reg: float = 0.01
    seed: int = 0


@dataclass
class TrainResult:
    """What training leaves behind."""

    state: DataFrame
    offer_ids: list[str]
    offer_factors: dict[int, np.ndarray]
    history: dict[int, list[float | None]]
    diverged_at: dict[int, int | None]
    configs: dict[int, Config]
    n_blocks: int
    extra: dict = field(default_factory=dict)

    def user_factors(self, config: int = 0) -> DataFrame:
        """``user_id`` and ``factors`` of one configuration."""
        k = self.configs[config].k
        rows = self.state.where(F.col("config") == config)
        exploded = rows.select(
            F.posexplode("user_ids").alias("_i", "user_id"), "user_factors"
        )
        return exploded.select(
            "user_id",
            F.slice("user_factors", F.col("_i") * k + 1, F.lit(k)).alias("factors"),
        )

    def offer_factor_table(self, spark: SparkSession, config: int = 0) -> DataFrame:
        """``offer_id`` and ``factors`` of one configuration (catalogue-sized)."""
        q = self.offer_factors[config]
        rows = [(o, [float(x) for x in q[i]]) for i, o in enumerate(self.offer_ids)]
        return spark.createDataFrame(rows, "offer_id string, factors array<double>")

    def loss_table(self, spark: SparkSession, config: int = 0) -> DataFrame:
        """``epoch``, ``sse`` and ``diverged`` per epoch of one configuration."""
        return history_table(spark, self.history[config], self.diverged_at[config])


def history_table(spark: SparkSession, history: list[float | None], diverged_at: int | None) -> DataFrame:
    rows = []
    for e, v in enumerate(history):
        bad = diverged_at is not None and e >= diverged_at
        finite = v is not None and math.isfinite(v)
        rows.append((e, float(v) if finite and not bad else None, bool(bad)))
    return spark.createDataFrame(rows, "epoch int, sse double, diverged boolean")


def hashed_matrix(seed: int, side: str, keys: list[str], k: int) -> np.ndarray:
    """Same values as :func:`offerlens.functions.hashing.hashed_uniform`, for every key and index below ``k``."""
    ends = [f":{i}".encode() for i in range(k)]
    starts = (f"{seed}:{side}:{key}".encode() for key in keys)
    digests = b"".join([hashlib.md5(start + end).digest()[:4] for start in starts for end in ends])
    return np.frombuffer(digests, dtype=">u4").reshape(len(keys), k) / 4294967296.0


def _sse(users: np.ndarray, offers: np.ndarray, y: np.ndarray, p: np.ndarray, q: np.ndarray) -> float:
    if len(y) == 0:
        return 0.0
    with np.errstate(all="ignore"):
        pred = np.einsum("ij,ij->i", p[users], q[offers])
        return float(np.sum((y - pred) ** 2))


def sgd_schedule(users: np.ndarray, offers: np.ndarray, y: np.ndarray, n_offers: int) -> list:
    """Cells grouped into levels that the sequential pass can run together.

    Cell ``n`` reads the user factor left by the user's previous cell and the
    offer factor left by the offer's previous cell, and nothing else.  Giving
    each cell a level one above the larger level of those two predecessors
    puts cells of distinct users and distinct offers in every level, so one
    level is one vectorised update and running the levels in order performs
    exactly the sequential pass.  Cells are in user order, so a user's
    previous cell is the preceding one.
    """
    ulist = users.tolist()
    olist = offers.tolist()
    level = np.empty(len(ulist), dtype=np.int64)
    last_offer = [0] * n_offers
    prev_user, prev_level = -1, 0
    for n in range(len(ulist)):
        from_user = prev_level if ulist[n] == prev_user else 0
        from_offer = last_offer[olist[n]]
        lv = (from_user if from_user > from_offer else from_offer) + 1
        level[n] = lv
        last_offer[olist[n]] = lv
        prev_user, prev_level = ulist[n], lv
    if len(ulist) == 0:
        return []
    order = np.argsort(level, kind="stable")
    bounds = np.searchsorted(level[order], np.arange(1, int(level.max()) + 2))
    return [(users[order[a:b]], offers[order[a:b]], y[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]


def _sgd_epoch(users, offers, y, p, q, rate, schedule=None) -> None:
    """One sequential pass over the cells, run level by level; ``rate`` is a number or one per user."""
    if schedule is None:
        schedule = sgd_schedule(users, offers, y, q.shape[0])
    two_rate = np.broadcast_to(2.0 * np.asarray(rate), len(p))
    with np.errstate(all="ignore"):
        for u, o, yl in schedule:
            pu = p[u]
            qo = q[o]
            g = ((yl - (pu * qo).sum(axis=1)) * two_rate[u])[:, None]
            pu += g * qo
            qo += g * pu
            p[u] = pu
            q[o] = qo


def solve_users(users, offers, y, p, q, reg, chunk_values=1 << 20) -> None:
    """Least-squares user factors given the offer factors.

    Cells are in user order.  Users with equally many cells are solved together, and a
    user with fewer cells than features by a system of the size of their cells, which
    has the same solution.
    """
    k = q.shape[1]
    starts = np.searchsorted(users, np.arange(p.shape[0] + 1))
    counts = np.diff(starts)
    p[counts == 0] = 0.0
    for n in np.unique(counts[counts > 0]):
        alike = np.flatnonzero(counts == n)
        step = max(1, chunk_values // (n * max(n, k)))
        for some in np.split(alike, range(step, len(alike), step)):
            at = starts[some][:, None] + np.arange(n)
            qo, target = q[offers[at]], y[at][:, :, None]
            qt = qo.transpose(0, 2, 1)
            if n < k:
                p[some] = (qt @ np.linalg.solve(qo @ qt + reg * np.eye(n), target))[:, :, 0]
            else:
                p[some] = np.linalg.solve(qt @ qo + reg * np.eye(k), qt @ target)[:, :, 0]


def _offer_normal_equations(users, offers, y, p, n_offers):
    k = p.shape[1]
    ata = np.zeros((n_offers, k, k))
    atb = np.zeros((n_offers, k))
    order = np.argsort(offers, kind="stable")
    bounds = np.searchsorted(offers[order], np.arange(n_offers + 1))
    for o in range(n_offers):
        mine = order[bounds[o] : bounds[o + 1]]
        pu = p[users[mine]]
        ata[o] = pu.T @ pu
        atb[o] = pu.T @ y[mine]
    return ata, atb


def solve_offers(ata: np.ndarray, atb: np.ndarray, q_old: np.ndarray, reg: float) -> np.ndarray:
    """Offer factors from summed normal equations; offers without cells keep theirs."""
    k = q_old.shape[1]
    q = q_old.copy()
    has = np.abs(ata).sum(axis=(1, 2)) > 0
    if has.any():
        q[has] = np.linalg.solve(ata[has] + reg * np.eye(k)[None, :, :], atb[has][:, :, None])[:, :, 0]
    return q


def _start_factors(row, cfg: Config, known: dict) -> np.ndarray:
    """User factors a block starts from; configurations of one seed and size share the hashed ones in ``known``."""
    if row.user_factors is not None and len(row.user_factors):
        return np.asarray(row.user_factors, dtype=np.float64).reshape(-1, cfg.k)
    key = (cfg.seed, cfg.k, int(row.block))
    if key not in known:
        known[key] = hashed_matrix(cfg.seed, "user", list(row.user_ids), cfg.k)
    return known[key]


def _train_blocks(rows: list, offer_q: dict[int, np.ndarray], configs: dict[int, Config], local_epochs: int) -> list[dict]:
    """One round of blocks of equal solver and number of features.

    Blocks share no user, and each has its own copy of the offer factors, so their
    cells are updated together and every block still runs its own sequential pass.
    """
    cfgs, known = [configs[int(row.config)] for row in rows], {}
    als, m = cfgs[0].solver == "als", len(offer_q[int(rows[0].config)])
    starts = [_start_factors(row, cfg, known) for row, cfg in zip(rows, cfgs)]
    first_user = np.cumsum([0] + [len(start) for start in starts])
    first_cell = np.cumsum([0] + [len(row.cell_yield) for row in rows])
    p, q = np.concatenate(starts), np.concatenate([offer_q[int(row.config)] for row in rows])
    users = np.concatenate([np.asarray(row.cell_user, dtype=np.int64) + u for row, u in zip(rows, first_user)])
    offers = np.concatenate([np.asarray(row.cell_offer, dtype=np.int64) + m * i for i, row in enumerate(rows)])
    y = np.concatenate([np.asarray(row.cell_yield, dtype=np.float64) for row in rows])
    parts = [(slice(*first_user[i : i + 2]), slice(*first_cell[i : i + 2]), slice(m * i, m * i + m)) for i in range(len(rows))]

    def losses() -> list[float]:
        return [_sse(users[c], offers[c], y[c], p, q) for _, c, _ in parts]

    q0, sse_start, sse_local = q.copy(), losses(), [[] for _ in rows]
    diverged = [not math.isfinite(loss) for loss in sse_start]
    sums: dict[int, list[np.ndarray]] = {}
    if not als and local_epochs:
        schedule = sgd_schedule(users, offers, y, len(q))
        rate = np.repeat([cfg.rate for cfg in cfgs], np.diff(first_user))
    for _ in range(local_epochs):
        if all(diverged):
            break
        with np.errstate(all="ignore"):
            if not als:
                _sgd_epoch(users, offers, y, p, q, rate, schedule)
            for i, (u, c, o) in enumerate(parts if als else []):
                if not diverged[i]:
                    mine, theirs = users[c] - u.start, offers[c] - o.start
                    solve_users(mine, theirs, y[c], p[u], q[o], cfgs[i].reg)
                    sums.setdefault(int(rows[i].config), []).append(_offer_normal_equations(mine, theirs, y[c], p[u], m))
        for i, loss in enumerate(losses()):
            sse_local[i].append(loss)
            diverged[i] = diverged[i] or not (math.isfinite(loss) and np.isfinite(p[parts[i][0]]).all() and np.isfinite(q[parts[i][2]]).all())
    cells_of = np.bincount(offers, minlength=len(q))[:, None]
    with np.errstate(all="ignore"):
        delta = (q - q0) * cells_of
    out, seen = [], set()
    for i, (row, (u, c, o)) in enumerate(zip(rows, parts)):
        config = int(row.config)
        done = {"config": config, "block": int(row.block), "diverged": diverged[i], "n_cells": c.stop - c.start, "sse_start": sse_start[i], "sse_local": sse_local[i]}
        if local_epochs:
            done |= {name: getattr(row, name) for name in ("user_ids", "cell_user", "cell_offer", "cell_yield")} | {"user_factors": p[u].ravel()}
        if config not in seen:  # A configuration's first block carries the sums of all its blocks here.
            seen.add(config)
            done["offer_delta"] = sum(delta[parts[j][2]] for j, other in enumerate(rows) if int(other.config) == config).ravel()
            if config in sums:
                done["offer_ata"], done["offer_atb"] = (sum(part).ravel() for part in zip(*sums[config]))
        out.append(done)
    return out


def _round_function(offer_q: dict[int, np.ndarray], configs: dict[int, Config], local_epochs: int):
    """The work of one round, run on the executors; without epochs it only measures the loss."""

    def run(batches):
        for pdf in batches:
            alike: dict[tuple, list] = {}
            out = []
            for row in pdf.itertuples(index=False):
                cfg = configs[int(row.config)]
                if row.diverged:
                    out.append(row._asdict() | {"n_cells": len(row.cell_yield), "sse_start": math.nan, "sse_local": []})
                else:
                    alike.setdefault((cfg.solver, cfg.k), []).append(row)
            for rows in alike.values():
                for i in range(0, len(rows), BLOCKS_PER_TASK):
                    out += _train_blocks(rows[i : i + BLOCKS_PER_TASK], offer_q, configs, local_epochs)
            columns = {f.name: pd.Series([row.get(f.name) for row in out], dtype=object) for f in ROUND_SCHEMA.fields}
            yield pd.DataFrame(columns)

    return run


_SUMS = {"n_cells": pa.int64(), "sse_start": pa.float64()} | dict.fromkeys(("sse_local", "offer_delta", "offer_ata", "offer_atb"), pa.list_(pa.float64()))


def _run_round(state: DataFrame, offer_q: dict[int, np.ndarray], configs: dict[int, Config], n_blocks: int, local_epochs: int) -> DataFrame:
    """One round of all blocks; Arrow hands each array over whole, where ``mapInPandas`` would convert value by value."""
    train_blocks = _round_function(offer_q, configs, local_epochs)

    def run(batches):
        for batch in batches:
            schema = pa.schema([*batch.schema, *(pa.field(name, kind) for name, kind in _SUMS.items())])
            for out in train_blocks(iter([batch.to_pandas()])):
                yield pa.RecordBatch.from_pandas(out, schema, preserve_index=False)

    # Reading a small table would put all blocks into one task.
    return _deal(state, configs, n_blocks).mapInArrow(run, ROUND_SCHEMA)


def _deal(state: DataFrame, configs: dict[int, Config], n_blocks: int) -> DataFrame:
    """The blocks dealt evenly over the tasks, those of equal number of features side by side.

    All cores are busy to the end: there are as many tasks as cores, or a multiple.
    """
    n_rows, cores = n_blocks * len(configs), state.sparkSession.sparkContext.defaultParallelism
    per_task = math.ceil(n_rows / (cores * math.ceil(n_rows / (cores * BLOCKS_PER_TASK))))
    first, step, before = [], [], 0
    for k in sorted({cfg.k for cfg in configs.values()}):
        same = sorted(c for c, cfg in configs.items() if cfg.k == k)
        for i, c in enumerate(same):
            first += [F.lit(c), F.lit(before * n_blocks + i)]
            step += [F.lit(c), F.lit(len(same))]
        before += len(same)
    number = F.element_at(F.create_map(*first), F.col("config")) + F.col("block") * F.element_at(F.create_map(*step), F.col("config"))
    return state.repartitionById(math.ceil(n_rows / per_task), F.floor(number / per_task).cast("int"))


_BLOCK_SCHEMA = T.StructType([f for f in STATE_SCHEMA.fields if f.name != "config"])


def _pack_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """One block's cells, in (user, offer) order, packed into a single state row."""
    pdf = pdf.sort_values(["user_id", "offer_id"], kind="mergesort")
    codes, uniques = pd.factorize(pdf["user_id"], sort=True)
    return pd.DataFrame(
        {
            "block": [int(pdf["block"].iloc[0])],
            "user_ids": [list(uniques)],
            "cell_user": [codes.astype("int32").tolist()],
            "cell_offer": [pdf["_o"].astype("int32").tolist()],
            "cell_yield": [pdf["yield"].astype("float64").tolist()],
            "user_factors": [None],
            "diverged": [False],
        }
    )


def prepare_blocks(cells: DataFrame, offer_ids: list[str], configs: dict[int, Config], n_blocks: int) -> DataFrame:
    """One state row per (configuration, block).

    Blocks are a hash of the user id, so a block holds whole users and about
    ``n_cells / n_blocks`` cells; packing a block into a row therefore holds
    a bounded amount of data in one task.
    """
    spark = cells.sparkSession
    offer_index = spark.createDataFrame([(o, i) for i, o in enumerate(offer_ids)], "offer_id string, _o int")
    blocked = (
        cells.select("user_id", "offer_id", "yield")
        .join(F.broadcast(offer_index), "offer_id")
        .withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)).cast("int"))
    )
    base = blocked.groupBy("block").applyInPandas(_pack_block, _BLOCK_SCHEMA)
    # One row per configuration: a handful of literals, expanded per block.
    config_ids = F.explode(F.array(*[F.lit(c) for c in sorted(configs)])).alias("config")
    return base.select(config_ids, *[f.name for f in _BLOCK_SCHEMA.fields]).select(*STATE_COLUMNS)


def saved_epoch(spark: SparkSession, state_dir: str, configs: dict[int, Config], epoch: int | None = None) -> tuple[int, TrainResult] | None:
    """What :func:`train` saved in ``state_dir`` after ``epoch`` (default: the last one), or None."""
    names = [n for n in storage.list_folders(spark, state_dir) if n.startswith("epoch=") and epoch in (None, int(n[6:]))]
    for name in reversed(names):
        for attempt in storage.list_folders(spark, f"{state_dir}/{name}"):
            path = f"{state_dir}/{name}/{attempt}"
            if storage.exists(spark, f"{path}/progress.json"):
                saved = json.loads(spark.read.text(f"{path}/progress.json", wholetext=True).first()[0])
                state = spark.read.schema(ROUND_SCHEMA).parquet(f"{path}/state").select(*STATE_COLUMNS)
                factors, history, diverged = ({int(c): v for c, v in saved[key].items()} for key in ("offer_factors", "history", "diverged_at"))
                factors = {c: np.array(q, dtype=np.float64).reshape(-1, configs[c].k) for c, q in factors.items()}
                return int(name[6:]), TrainResult(state, saved["offer_ids"], factors, history, diverged, configs, saved["n_blocks"])
    return None


def train(
    cells: DataFrame,
    configs: dict[int, Config],
    epochs: int,
    *,
    cells_per_block: int = 5_000,
    average_every: int = 10,
    state_dir: str | None = None,
    stop_at: list[int] | None = None,
    on_epoch=None,
    n_blocks: int | None = None,
) -> TrainResult:
    """Train every configuration side by side on the observed ``cells``.

    ``cells`` has ``user_id``, ``offer_id`` and a non-null ``yield``.  The state is
    saved in ``state_dir`` whenever the blocks are brought together, and a later call
    with the same folder resumes from the last save.  With ``average_every`` 1 that is
    after every epoch, and every loss is that of the saved factors.  ``stop_at`` lists
    epochs at which ``on_epoch(result, epoch)`` is called with the factors of that epoch.
    """
    spark = cells.sparkSession
    state_dir = state_dir or storage.new_run_dir(spark, "training")
    offer_rows = collect_offers(cells.groupBy("offer_id").agg(F.count(F.lit(1)).alias("n")), ["offer_id", "n"])
    offer_ids = [r["offer_id"] for r in offer_rows]
    offer_cells = np.array([r["n"] for r in offer_rows], dtype=np.float64)[:, None]
    if n_blocks is None:
        n_blocks = max(1, math.ceil(offer_cells.sum() / cells_per_block))
    als = any(cfg.solver == "als" for cfg in configs.values())
    stops = sorted(set(stop_at or []))
    last = saved_epoch(spark, state_dir, configs)
    if last is None:
        offer_q = {c: hashed_matrix(cfg.seed, "offer", offer_ids, cfg.k) for c, cfg in configs.items()}
        state = storage.cut_lineage(prepare_blocks(cells, offer_ids, configs, n_blocks))
        epoch, last = 0, (0, TrainResult(state, offer_ids, offer_q, {c: [] for c in configs}, dict.fromkeys(configs), configs, n_blocks))
    epoch, result = last
    offer_q, diverged_at = result.offer_factors, result.diverged_at
    history = {c: (known + [None] * (epochs + 1))[: epochs + 1] for c, known in result.history.items()}
    state = result.state
    while epoch < epochs:
        local = 1 if als else min([average_every, epochs - epoch, *(e - epoch for e in stops if e > epoch)])
        out = _run_round(state, offer_q, configs, n_blocks, local)
        save = f"{state_dir}/epoch={epoch + local:06d}/{uuid.uuid4().hex}"
        out.write.parquet(f"{save}/state")
        out = spark.read.schema(ROUND_SCHEMA).parquet(f"{save}/state")
        summary = _summarise(out, configs, len(offer_ids), als)
        for c, cfg in configs.items():
            if diverged_at[c] is not None or c not in summary:
                continue
            s = summary[c]
            history[c][epoch] = s["sse_start"][0]
            history[c][epoch + 1 : epoch + 1 + len(s["sse_local"])] = s["sse_local"].tolist()
            bad = [e for e in range(epoch, epoch + local + 1) if history[c][e] is not None and not math.isfinite(history[c][e])]
            if cfg.solver == "als":
                ata = s["offer_ata"].reshape(len(offer_ids), cfg.k, cfg.k)
                offer_q[c] = solve_offers(ata, s["offer_atb"].reshape(len(offer_ids), cfg.k), offer_q[c], cfg.reg)
            else:
                offer_q[c] = offer_q[c] + s["offer_delta"].reshape(len(offer_ids), cfg.k) / offer_cells
            if bad or not np.isfinite(offer_q[c]).all():
                diverged_at[c] = min(bad, default=epoch + local)
        epoch += local
        state = out.select(*STATE_COLUMNS)
        progress = {"offer_ids": offer_ids, "n_blocks": n_blocks, "diverged_at": diverged_at}
        progress |= {"offer_factors": {c: q.ravel().tolist() for c, q in offer_q.items()}, "history": {c: h[: epoch + 1] for c, h in history.items()}}
        # The save counts from here on; an attempt that was cut short is never read.
        storage.write_text(spark, f"{save}/progress.json", json.dumps(progress))
        if on_epoch is not None and epoch in stops:
            on_epoch(TrainResult(state, offer_ids, dict(offer_q), history, diverged_at, configs, n_blocks), epoch)
    final = _summarise(_run_round(state, offer_q, configs, n_blocks, 0), configs, len(offer_ids), False)
    for c in configs:
        if diverged_at[c] is None and c in final:
            history[c][epochs] = float(final[c]["sse_start"][0])
            if not math.isfinite(history[c][epochs]):
                diverged_at[c] = epochs
    return TrainResult(state, offer_ids, offer_q, history, diverged_at, configs, n_blocks)


def _summarise(out: DataFrame, configs: dict[int, Config], n_offers: int, normal_equations: bool) -> dict[int, dict[str, np.ndarray]]:
    """Sum each configuration's per-block arrays by position; only catalogue-sized sums reach the driver."""
    widths = {"sse_start": lambda k: 1, "sse_local": lambda k: None, "offer_delta": lambda k: n_offers * k}
    if normal_equations:
        widths |= {"offer_ata": lambda k: n_offers * k * k, "offer_atb": lambda k: n_offers * k}
    arrays = [F.struct(F.lit(name).alias("name"), (F.array(name) if name == "sse_start" else F.col(name)).alias("v")) for name in widths]
    sums = (
        out.select("config", F.inline(F.array(*arrays)))
        .select("config", "name", F.posexplode("v").alias("pos", "v"))
        .groupBy("config", "name", "pos")
        .agg(F.sum(F.coalesce("v", F.lit(float("nan")))).alias("v"))
        .toPandas()
    )
    result: dict[int, dict[str, np.ndarray]] = {}
    for (c, name), part in sums.groupby(["config", "name"]):
        total = np.zeros(widths[name](configs[c].k) or int(part["pos"].max()) + 1)
        total[part["pos"].to_numpy()] = part["v"].to_numpy()
        result.setdefault(int(c), {n: np.zeros(w(configs[c].k) or 0) for n, w in widths.items()})[name] = total
    return result
