"""Jobs around observed yields, scoring, ranking and recommendation.

Jobs that check a step of the scoring chain in isolation use one of two
stand-in models instead of trained factors:

- the exact rank-two yield model ``s(u, o) = difficulty(o) - a(u)``, which
  reproduces every observed cell, and
- seeded hash factors (seed 0, four features), which give every user a
  different offer order, so ranking and error figures are non-trivial.

The trained model is used by ``fit_offer_model`` and the recommendation jobs
built on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.normal import profit_probability
from offerlens.functions.time import utc_day
from offerlens.operators import recommend as rec
from offerlens.operators import scoring, timed_yields
from offerlens.operators import yields as yield_ops
from offerlens.operators.factorize import Config, train
from offerlens.operators.ranking import exact_median
from offerlens.plans.context import ExportedTables, Tables
from offerlens.sources.storage import complete, list_folders, new_run_dir, write_once, write_table

CONFIDENCE_LEVELS = [0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]


# Observed yields -------------------------------------------------------------


def eligible_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completions that count toward yield, one row per event."""
    t = Tables(spark, data_dir)
    return yield_ops.eligible_completions(t.events, t.catalogue).select("seq", "user_id", "offer_id")


def completion_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible completion with difficulty, mean spend and yield."""
    t = Tables(spark, data_dir)
    return yield_ops.completion_yield(yield_ops.eligible_completions(t.events, t.catalogue), t.spend)


def point_in_time_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield of each completion from only what the log held before it: training data free of later knowledge."""
    t = Tables(spark, data_dir)
    return write_table(timed_yields.point_in_time_yields(t.events, t.catalogue, t.profiles), new_run_dir(spark, "point_in_time_yields"))


def yield_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed yield per (customer, offer) pair, written as the observed yield table."""
    t = Tables(spark, data_dir)
    return write_table(t.matrix_once(), new_run_dir(spark, "yield_matrix"))


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, offers, cells and density of the observed yield matrix."""
    return yield_ops.matrix_stats(Tables(spark, data_dir).matrix)


def pivot_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed yields with one row per customer and one column per catalogue offer."""
    t = Tables(spark, data_dir)
    offers = sorted(r["offer_id"] for r in scoring.collect_offers(t.catalogue, ["offer_id"]))
    return yield_ops.pivot_yield(t.matrix, offers)


# Stand-in scores ---------------------------------------------------------------


def standin_user_scores(t: Tables) -> DataFrame:
    """Per model user: ``user_id``, ``average_transaction``, ``sigma`` and ranked ``scores``."""
    return scoring.standin_scores(t.users, t.offers)


def hashed_user_scores(t: Tables, seed: int = 0, k: int = 4) -> DataFrame:
    """Per model user: ranked scores of the seeded hash factors."""
    factors = scoring.init_factors(t.cells, seed, k)
    users, offers = scoring.split_factors(factors)
    return scoring.factor_scores(users, offers)


def init_factors(spark: SparkSession, data_dir: str, seed: int = 0, k: int = 4) -> DataFrame:
    """Seeded starting factors of every model user and offer."""
    return scoring.init_factors(Tables(spark, data_dir).cells, seed, k)


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model user x model offer score of the seeded hash factors."""
    users, offers = scoring.split_factors(scoring.init_factors(Tables(spark, data_dir).cells, 0, 4))
    return scoring.score_matrix(users, offers)


def training_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error of the seeded hash factors over the observed cells."""
    t = Tables(spark, data_dir)
    users, offers = scoring.split_factors(scoring.init_factors(t.cells, 0, 4))
    return scoring.training_loss(t.cells, users, offers)


def rank_personal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All model offers per model user, best hash-factor score first."""
    ranked = hashed_user_scores(Tables(spark, data_dir))
    return scoring.explode_ranked(ranked.select("user_id", "scores"), keep=["user_id"]).select(
        "user_id", "rank", "offer_id", "score"
    )


def _standin_long(t: Tables) -> DataFrame:
    ranked = standin_user_scores(t)
    return scoring.explode_ranked(ranked.select("user_id", "sigma", "scores"), keep=["user_id", "sigma"])


def _standin_medians(t: Tables) -> DataFrame:
    """Median stand-in score per model offer.

    A score is the offer's difficulty minus the user's mean spend, so one median
    of the mean spends gives those of all offers.
    """
    row = exact_median(t.users, [], "average_transaction").first()
    middle, n = (row["median"], row["n"]) if row else (None, 0)
    return t.offers.select(
        "offer_id", (F.col("difficulty") - F.lit(middle).cast("double")).alias("median_yield"), F.lit(n).cast("long").alias("n_users")
    )


def median_offer_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median stand-in score per model offer over all model users."""
    return _standin_medians(Tables(spark, data_dir))


def rank_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model offers ranked by median stand-in score, the cold-start order."""
    medians = median_offer_yield(spark, data_dir)
    return rec.popular_ranking(medians).select("rank", "offer_id", "median_yield")


def approx_median_offer_yield(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median stand-in score per model offer, from mergeable sketches."""
    long = _standin_long(Tables(spark, data_dir))
    return long.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.percentile_approx("score", 0.5, accuracy).alias("approx_median"),
    )


def median_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median spend deviation over all profiles, zeros included."""
    t = Tables(spark, data_dir)
    med = exact_median(t.spend, [], "stddev_transaction", "median_sigma")
    n = t.spend.agg(F.count(F.lit(1)).alias("n_profiles"))
    return n.join(med.select("median_sigma"), how="left").select(
        F.col("median_sigma"), "n_profiles"
    )


def approx_median_sigma(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median spend deviation over all profiles."""
    t = Tables(spark, data_dir)
    return t.spend.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("stddev_transaction", 0.5, accuracy).alias("approx_median_sigma"),
    )


def profit_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each stand-in score is a profit given the user's deviation."""
    long = _standin_long(Tables(spark, data_dir))
    return long.select(
        "user_id", "offer_id", "score", "sigma", profit_probability(F.col("score"), F.col("sigma")).alias("probability")
    )


def confidence_filter(spark: SparkSession, data_dir: str, confidence: float = 0.9) -> DataFrame:
    """Model user x offer pairs whose stand-in profit probability exceeds the confidence."""
    from offerlens.functions.normal import normal_quantile

    ranked = standin_user_scores(Tables(spark, data_dir))
    kept = ranked.withColumn(
        "scores", scoring.keep_profitable(F.col("scores"), F.col("sigma"), F.lit(normal_quantile(confidence)))
    )
    return scoring.explode_ranked(kept.select("user_id", "scores"), keep=["user_id"]).select("user_id", "offer_id", "score")


def confidence_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs and served users at each of a ladder of confidence levels."""
    return rec.confidence_counts(standin_user_scores(Tables(spark, data_dir)), CONFIDENCE_LEVELS)


def lookup_user_scores(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """One customer's stand-in scores for all model offers and its deviation.

    Without a ``user_id`` the smallest model user id is looked up.
    """
    t = Tables(spark, data_dir)
    if user_id is None:
        first = t.users.agg(F.min("user_id")).collect()[0][0]
        user_id = first if first is not None else ""
    users = t.users.where(F.col("user_id") == F.lit(user_id))
    ranked = scoring.standin_scores(users, t.offers)
    return scoring.explode_ranked(ranked.select("user_id", "sigma", "scores"), keep=["user_id", "sigma"]).select(
        "user_id", "offer_id", "score", "sigma"
    )


# Requests ----------------------------------------------------------------------


def route_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal, cold-start or invalid routing of every request."""
    t = Tables(spark, data_dir)
    return rec.route_requests(t.requests, t.users.select("user_id")).select(
        "request_id", "user_id", "confidence", "strategy"
    )


def _standin_popular(t: Tables) -> DataFrame:
    return _standin_medians(t).select("offer_id", F.col("median_yield").alias("score"))


def recommend_offers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for every request under the exact rank-two yield model."""
    t = Tables(spark, data_dir)
    routed = rec.route_requests(t.requests, t.users.select("user_id"))
    return rec.recommend(routed, standin_user_scores(t), _standin_popular(t), t.median_sigma)


def top_offer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue row of each request's best exact-model recommendation."""
    t = Tables(spark, data_dir)
    top = recommend_offers_exact(spark, data_dir).where(F.col("rank") == 1)
    cat = t.portfolio.select(F.col("id").alias("offer_id"), "offer_type", "difficulty", "reward", "duration")
    return top.join(F.broadcast(cat), "offer_id").select(
        "request_id", "user_id", "offer_id", "offer_type", "difficulty", "reward", "duration", "score"
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model offer: requests that would receive it, rank-1 counts and strategy split."""
    t = Tables(spark, data_dir)
    recs = recommend_offers_exact(spark, data_dir)
    counts = recs.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum((F.col("rank") == 1).cast("long")).alias("n_top"),
        F.sum((F.col("strategy") == "personal").cast("long")).alias("n_personal"),
        F.sum((F.col("strategy") == "cold_start").cast("long")).alias("n_cold_start"),
    )
    return t.offers.select("offer_id").join(counts, "offer_id", "left").select(
        "offer_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_requests", "n_top", "n_personal", "n_cold_start")],
    )


def request_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily request volume split by routing outcome."""
    t = Tables(spark, data_dir)
    routed = rec.route_requests(t.requests, t.users.select("user_id"))
    return routed.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum((F.col("strategy") == "personal").cast("long")).alias("n_personal"),
        F.sum((F.col("strategy") == "cold_start").cast("long")).alias("n_cold_start"),
        F.sum((F.col("strategy") == "invalid").cast("long")).alias("n_invalid"),
        F.count_distinct("user_id").alias("n_distinct_users"),
    )


#: Tables that make up a saved model; the last is written when the others are complete.
MODEL_TABLES = ("user_factors", "offer_factors", "model_users", "spread")

# Trained model -----------------------------------------------------------------


class Diverged(ValueError):
    """Training left the finite numbers; no model was published."""


class FittedModel:
    """A trained factorization, read from the folder that holds all it needs to answer requests.

    ``fitted_factors`` are those of the customers it was trained on; ``user_factors``
    and ``users`` also hold the customers that :func:`add_users` added since.
    """

    def __init__(self, spark: SparkSession, run_dir: str):
        self.run_dir = run_dir
        self.fitted_factors, self.offer_factors, self.users, spread = (
            spark.read.parquet(f"{run_dir}/{name}") for name in MODEL_TABLES
        )
        self.median_sigma = float(spread.first()["median_sigma"])
        self.user_factors = self.fitted_factors
        for name in list_folders(spark, f"{run_dir}/added"):
            if complete(spark, f"{run_dir}/added/{name}/model_users"):
                factors, users = (spark.read.parquet(f"{run_dir}/added/{name}/{table}") for table in ("user_factors", "model_users"))
                self.user_factors, self.users = self.user_factors.unionByName(factors), self.users.unionByName(users)

    def user_scores(self) -> DataFrame:
        """Per model user: ``user_id``, ``sigma`` and ranked predicted ``scores``."""
        ranked = scoring.factor_scores(self.user_factors, self.offer_factors)
        return ranked.join(self.users, "user_id")

    def predictions(self, user_factors: DataFrame | None = None) -> DataFrame:
        ranked = scoring.factor_scores(user_factors or self.user_factors, self.offer_factors)
        return scoring.explode_ranked(ranked.select("user_id", "scores"), keep=["user_id"])

    def popular(self) -> DataFrame:
        """Median prediction per model offer over the customers it was trained on, computed once per model."""
        medians = exact_median(self.predictions(self.fitted_factors), ["offer_id"], "score", "score").select("offer_id", "score")
        return write_once(medians, f"{self.run_dir}/popular")

    def recommend(self, requests: DataFrame) -> DataFrame:
        """Kept offers for every valid request."""
        routed = rec.route_requests(requests, self.users.select("user_id"))
        return rec.recommend(routed, self.user_scores(), self.popular(), self.median_sigma).select(
            "request_id", "user_id", "strategy", "rank", "offer_id", F.col("score").alias("predicted_yield"), "probability"
        )


def fit(
    t: Tables,
    k: int = 35,
    rate: float = 0.0002,
    epochs: int = 100,
    seed: int = 0,
    solver: str = "sgd",
    reg: float = 0.01,
    run_dir: str | None = None,
    write_clean_tables: bool = True,
) -> FittedModel:
    """Clean the inputs, build observed yields and train the factorization.

    Everything is written below ``run_dir`` (a fresh folder by default): the
    three cleaned tables, the observed yields, the training state every few
    epochs (a later call with the same ``run_dir`` resumes from it), the loss
    per epoch and the user and offer factor tables.
    """
    from offerlens.operators import encode, events, spend

    spark = t.spark
    run_dir = run_dir or new_run_dir(spark, "fit_offer_model")
    if write_clean_tables:
        write_once(spend.clean_profile(t.profiles, t.events), f"{run_dir}/clean_profile")
        write_once(encode.clean_portfolio(t.portfolio), f"{run_dir}/clean_portfolio")
        write_once(events.clean_transcript(t.events), f"{run_dir}/clean_transcript")
    cells = yield_ops.observed_cells(write_once(t.matrix, f"{run_dir}/yield_matrix"))
    cfg = Config(k=k, rate=rate, solver=solver, reg=reg, seed=seed)
    result = train(cells, {0: cfg}, epochs, state_dir=f"{run_dir}/training")
    write_once(result.loss_table(spark, 0).coalesce(1), f"{run_dir}/training_loss")
    if result.diverged_at[0] is not None:
        raise Diverged(
            f"training diverged at epoch {result.diverged_at[0]}; nothing was published. "
            f"Try a smaller rate than {rate} (losses: {run_dir}/training_loss)"
        )
    write_once(result.user_factors(0), f"{run_dir}/user_factors")
    write_once(result.offer_factor_table(spark, 0), f"{run_dir}/offer_factors")
    write_once(t.users.select("user_id", "sigma"), f"{run_dir}/model_users")
    write_once(spark.createDataFrame([(t.median_sigma,)], "median_sigma double").coalesce(1), f"{run_dir}/spread")
    return load_model(spark, run_dir)


def add_users(model: FittedModel, factors: DataFrame, users: DataFrame) -> None:
    """Add customers (``user_id`` with ``factors`` and with ``sigma``) to a saved model.

    They go to a folder of their own, which counts once both tables are complete.
    """
    added = f"{model.run_dir}/added/{uuid.uuid4().hex}"
    write_table(factors.select("user_id", "factors"), f"{added}/user_factors")
    write_table(users.select("user_id", "sigma"), f"{added}/model_users")


def load_model(spark: SparkSession, run_dir: str) -> FittedModel:
    """The model that :func:`fit` saved in ``run_dir``; nothing is trained and no input table is read."""
    missing = [name for name in MODEL_TABLES if not complete(spark, f"{run_dir}/{name}")]
    if missing:
        raise ValueError(f"{run_dir} holds no finished model: {', '.join(missing)} missing")
    return FittedModel(spark, run_dir)


def fit_offer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default model and return every model user x offer prediction."""
    return _fit_and_predict(Tables(spark, data_dir))


def fit_from_jsonl(spark: SparkSession, export_dir: str) -> DataFrame:
    """As :func:`fit_offer_model`, from JSON Lines exports of profiles, catalogue and event log."""
    return _fit_and_predict(ExportedTables(spark, export_dir))


def _fit_and_predict(t: Tables) -> DataFrame:
    spark = t.spark
    model = fit(t)
    preds = model.predictions().select("user_id", "offer_id", F.col("score").alias("predicted_yield"))
    cells = yield_ops.observed_cells(spark.read.parquet(f"{model.run_dir}/yield_matrix")).select(
        "user_id", "offer_id", F.lit(True).alias("observed")
    )
    return preds.join(cells, ["user_id", "offer_id"], "left").select(
        "user_id", "offer_id", "predicted_yield", F.coalesce("observed", F.lit(False)).alias("observed")
    )


def factorize_sgd(
    spark: SparkSession, data_dir: str, k: int = 35, rate: float = 0.0002, epochs: int = 100, seed: int = 0, run_dir: str | None = None
) -> DataFrame:
    """Loss per epoch of stochastic-gradient training.

    Factors are saved after every epoch, and each loss is that of the saved factors.
    A run that was stopped goes on from its last epoch when it gets the same ``run_dir``.
    """
    run_dir = run_dir or new_run_dir(spark, "factorize_sgd")
    cells = write_once(Tables(spark, data_dir).cells, f"{run_dir}/yield_matrix")
    result = train(cells, {0: Config(k=k, rate=rate, seed=seed)}, epochs, average_every=1, state_dir=f"{run_dir}/training")
    write_once(result.user_factors(0), f"{run_dir}/user_factors")
    write_once(result.offer_factor_table(spark, 0), f"{run_dir}/offer_factors")
    return result.loss_table(spark, 0)


def factorize_regularized(spark: SparkSession, data_dir: str, rank: int = 35, reg: float = 0.01, epochs: int = 15, seed: int = 0) -> DataFrame:
    """User and offer factors from regularised alternating least squares."""
    t = Tables(spark, data_dir)
    run_dir = new_run_dir(spark, "factorize_regularized")
    result = train(t.cells, {0: Config(k=rank, solver="als", reg=reg, seed=seed)}, epochs, state_dir=f"{run_dir}/training")
    users = result.user_factors(0).select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "factors")
    offers = result.offer_factor_table(spark, 0).select(F.lit("offer").alias("side"), F.col("offer_id").alias("id"), "factors")
    users.write.parquet(f"{run_dir}/user_factors")
    offers.write.parquet(f"{run_dir}/offer_factors")
    return spark.read.parquet(f"{run_dir}/user_factors").unionByName(spark.read.parquet(f"{run_dir}/offer_factors"))


def _model(t: Tables, model_dir: str | None, **settings) -> FittedModel:
    return load_model(t.spark, model_dir) if model_dir else fit(t, **settings)


def recommend_offers(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Recommendations for every request; invalid requests are quarantined.

    Every job below trains a model, or takes the one saved in ``model_dir``.
    """
    t = Tables(spark, data_dir)
    model = _model(t, model_dir)
    run_dir = new_run_dir(spark, "recommend_offers")
    routed = rec.route_requests(t.requests, model.users.select("user_id"))
    routed.where(F.col("strategy") == "invalid").write.parquet(f"{run_dir}/request_quarantine")
    return write_table(model.recommend(t.requests), f"{run_dir}/recommendations")


def recommend_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then answer the requests from the saved files alone."""
    t = Tables(spark, data_dir)
    saved = fit(t, write_clean_tables=False).run_dir
    return load_model(spark, saved).recommend(t.requests)


def recommend_all_customers(
    spark: SparkSession, data_dir: str, confidence: float = 0.7, model_dir: str | None = None
) -> DataFrame:
    """Every model user's profitable offers at a confidence, from the trained model."""
    return recommend_profitable(_model(Tables(spark, data_dir), model_dir), confidence)


def recommend_profitable(model: FittedModel, confidence: float) -> DataFrame:
    """Every model user's profitable offers at a confidence, written as a table."""
    from offerlens.functions.normal import normal_quantile

    scores = model.user_scores()
    kept = scores.withColumn("scores", scoring.keep_profitable(F.col("scores"), F.col("sigma"), F.lit(normal_quantile(confidence))))
    out = scoring.explode_ranked(kept.select("user_id", "sigma", "scores"), keep=["user_id", "sigma"]).select(
        "user_id",
        "rank",
        "offer_id",
        F.col("score").alias("predicted_yield"),
        profit_probability(F.col("score"), F.col("sigma")).alias("probability"),
    )
    return write_table(out, f"{new_run_dir(out.sparkSession, 'recommend_all_customers')}/recommendations")


def recommend_by_segment(
    spark: SparkSession, data_dir: str, confidence: float = 0.7, model_dir: str | None = None
) -> DataFrame:
    """How many customers of each gender, age band and income band would get each model offer."""
    from offerlens.functions.bands import age_band, income_band
    from offerlens.functions.normal import normal_quantile

    t = Tables(spark, data_dir)
    model = _model(t, model_dir, write_clean_tables=False)
    z = F.lit(normal_quantile(confidence))
    # A bounded row per model offer: its cold-start score, or null if it is not profitable at this confidence.
    offers = [(r["offer_id"], r["score"]) for r in scoring.collect_offers(model.popular(), ["offer_id", "score"])]
    sigma = F.lit(model.median_sigma)
    offer = F.array(
        *[
            F.struct(F.lit(o).alias("offer_id"), F.when((sigma > 0) & (F.lit(s) > sigma * z), F.lit(s)).alias("cold"))
            for o, s in offers
        ]
    )
    kept = model.user_scores().select("user_id", scoring.keep_profitable(F.col("scores"), F.col("sigma"), z).alias("kept"))
    people = t.profiles.select(
        F.col("id").alias("user_id"),
        "gender",
        age_band(F.col("age")).alias("age_band"),
        income_band(F.col("income")).alias("income_band"),
    ).join(kept, "user_id", "left")
    pairs = people.select("gender", "age_band", "income_band", "kept", F.explode(offer).alias("o"))
    own = F.get(F.filter("kept", lambda x: x["offer_id"] == F.col("o.offer_id")), F.lit(0))["score"]
    modelled = F.col("kept").isNotNull()
    pairs = pairs.withColumn("own", own).withColumn("cold", F.when(~modelled, F.col("o.cold")))
    return pairs.groupBy("gender", "age_band", "income_band", F.col("o.offer_id").alias("offer_id")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum(modelled.cast("long")).alias("n_modelled"),
        F.count("own").alias("n_personal"),
        F.count("cold").alias("n_cold_start"),
        F.avg(F.coalesce("own", "cold")).alias("mean_predicted_yield"),
    )


def cold_start_offers(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The trained model's cold-start ranking with the shared deviation."""
    t = Tables(spark, data_dir)
    model = _model(t, model_dir, write_clean_tables=False)
    medians = model.popular().withColumnRenamed("score", "median_yield")
    return rec.popular_ranking(medians).select(
        "rank", "offer_id", "median_yield", F.lit(model.median_sigma).alias("median_sigma")
    )


def recommend_for_user(
    spark: SparkSession, data_dir: str, user_id: str | None = None, confidence: float = 0.9, model_dir: str | None = None
) -> DataFrame:
    """Profitable offers for one customer from the trained model.

    Without a ``user_id`` the customer of the earliest request is used.
    """
    t = Tables(spark, data_dir)
    if user_id is None:
        first = t.requests.where(F.col("user_id").isNotNull() & (F.col("user_id") != "")).orderBy("request_id").limit(1).collect()
        user_id = first[0]["user_id"] if first else ""
    model = _model(t, model_dir, write_clean_tables=False)
    out = rec.recommend_one(user_id, confidence, model.user_scores(), model.popular(), model.median_sigma)
    return out.select("rank", "offer_id", F.col("score").alias("predicted_yield"), "probability", "strategy")
