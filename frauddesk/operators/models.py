"""Training and scoring fraud classifiers with Spark MLlib.

Four boosted-tree presets differ only in their weights and rounds:

* ``v0.0``: two boosting rounds, a deliberately weak sanity check;
* ``v0.1``: MLlib's usual rounds and depth, unweighted;
* ``v0.2``: frauds weighted by the inverse fraud rate (class weights);
* ``v0.3``: frauds weighted by inverse fraud rate times relative amount (amount weights).

The fitted ``PipelineModel`` holds a ``VectorAssembler`` whose input columns are the feature
names, so scoring selects features by name: column order and the label never affect a score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frauddesk.functions.hashing import salted_hash
from frauddesk.operators.features import FEATURE_COLUMNS
from frauddesk.operators.ranking import number_rows
from frauddesk.operators.weights import amount_weights, class_weights

#: Boosting rounds, weighting and seed of each preset.
PRESETS = {
    "v0.0": {"max_iter": 2, "weights": None},
    "v0.1": {"max_iter": 20, "weights": None},
    "v0.2": {"max_iter": 20, "weights": "class"},
    "v0.3": {"max_iter": 20, "weights": "amount"},
}
SEED = 42


#: Training rows in one partition of a learner's input.
ROWS_PER_PARTITION = 1 << 15
#: Above this many partitions they grow to ``LARGE_PARTITION`` rows first, as every task of a boosting round has a cost.
FEW_PARTITIONS = 32
LARGE_PARTITION = 1 << 19

#: Training rows above which those that fall into the same bins are merged before boosted trees are fitted.
MERGE_ABOVE = 1 << 20
#: Bins of a feature, MLlib's usual number, and about how many rows their bounds are taken from.
MAX_BINS = 32
BOUNDS_FROM = 100_000
#: Ending of the name of a binned feature.
BINNED = "_bin"


#: Column with the weight of a learner's row.
WEIGHT = "_weight"
#: Column with the values of the event drawn for a row.
PARTNER = "_partner"


def learner_input(data: DataFrame, columns: Sequence[str], weight_col: str | None = None) -> DataFrame:
    """``columns`` of the training rows and their weight, in an order that depends on the rows alone.

    MLlib picks candidate splits by the place of a row, so the same rows must always lie in the same places,
    however files and shuffles dealt them out. Rows go to partitions, and are sorted there, by a hash of all their
    columns. Copies of a row become one that weighs as much, so a row delivered very often fills no partition. The
    number of partitions follows from the number of rows, not from the cluster: iterative learners run several
    short jobs a round, so a partition should hold enough rows to be worth a task.
    """
    rows = data.groupBy(*data.columns).agg(F.count(F.lit(1)).alias("_copies"))
    place = F.xxhash64(*data.columns)
    dealt = rows.repartition(partitions_for(data.count()), place).sortWithinPartitions(place, *data.columns)
    weight = F.col("_copies").cast("double") * (F.col(weight_col) if weight_col else F.lit(1.0))
    return dealt.select(*columns, weight.alias(WEIGHT))


def partitions_for(rows: int) -> int:
    """Partitions of a learner's input with so many rows."""
    small = max(1, -(-rows // ROWS_PER_PARTITION))
    return small if small <= FEW_PARTITIONS else max(FEW_PARTITIONS, -(-rows // LARGE_PARTITION))


def feature_bins(data: DataFrame, features: Sequence[str], rows: int) -> Bucketizer | None:
    """Bins for the features with many values, or None when there is no such feature.

    Boosted trees compare a feature with a few bounds only, which MLlib takes from a sample of the rows. Here they are
    quantiles of a larger one, chosen by a hash of the row, so that the same rows always give the same bins.
    """
    sample = data.where(F.pmod(F.xxhash64(*data.columns), F.lit(max(1, rows // BOUNDS_FROM))) == 0)
    shares = [i / MAX_BINS for i in range(1, MAX_BINS)]
    found = sample.agg(
        *[F.size(F.collect_set(c)).alias(f"{c}_values") for c in features],
        *[F.percentile(c, shares).alias(f"{c}_bounds") for c in features],
    ).first()
    many = [c for c in features if found[f"{c}_values"] > 2 * MAX_BINS]
    if not many:
        return None
    bounds = [[float("-inf"), *sorted(set(found[f"{c}_bounds"])), float("inf")] for c in many]
    return Bucketizer(inputCols=many, outputCols=[c + BINNED for c in many], splitsArray=bounds)


def merged_input(data: DataFrame, columns: Sequence[str], weight_col: str | None = None) -> DataFrame:
    """``columns`` of the training rows, each combination once, with the weight of all its rows.

    Trees fitted on it are those of the single rows. Weights are added as whole numbers, so their order does not matter.
    """
    unit = float(1 << 30)
    weight = F.round((F.col(weight_col) if weight_col else F.lit(1.0)) * unit).cast("long")
    return data.groupBy(*columns).agg((F.sum(weight) / unit).alias(WEIGHT))


def preset_config(preset: str) -> dict:
    """Settings of a named preset; an unknown name is an error."""
    if preset not in PRESETS:
        raise ValueError(f"unknown model preset {preset!r}; expected one of {sorted(PRESETS)}")
    return PRESETS[preset]


def training_features(dataset: DataFrame, id_col: str = "eventId", label_col: str = "is_fraud_flag") -> list[str]:
    """Every dataset column except the id and the label."""
    return [c for c in dataset.columns if c not in (id_col, label_col, "weight")]


def train_gbt(
    dataset: DataFrame,
    preset: str = "v0.3",
    features: Sequence[str] | None = None,
    label_col: str = "is_fraud_flag",
    seed: int = SEED,
    max_depth: int = 5,
    rounds: int | None = None,
) -> PipelineModel:
    """Fit a boosted-tree preset, with its own number of boosting rounds unless ``rounds`` is given, on a
    labelled model dataset.

    In a large dataset many rows look alike to the trees. They are merged first, so the rounds go over the
    combinations of binned features that occur, not over all rows.
    """
    config = preset_config(preset)
    features = list(features) if features is not None else training_features(dataset)
    data = dataset
    if config["weights"] == "class":
        data = class_weights(data, label_col)
    elif config["weights"] == "amount":
        data = amount_weights(data, label_col)
    weight_col = "weight" if config["weights"] else None
    ids = [c for c in ("eventId",) if c in data.columns]
    data = data.select(*ids, *features, F.col(label_col).cast("double").alias("_label"), *([weight_col] if weight_col else []))
    count = data.count()
    bins, inputs, merged = None, features, None
    if count > MERGE_ABOVE:
        bins = feature_bins(data, features, count)
        binned = bins.getInputCols() if bins else []
        inputs = [c + BINNED if c in binned else c for c in features]
        merged = merged_input(bins.transform(data) if bins else data, [*inputs, "_label"], weight_col).persist()
        data, weight_col = merged, WEIGHT
    data = learner_input(data, [*inputs, "_label"], weight_col).persist()
    try:
        if merged is not None:
            data.count()  # from here on only the learner's input is kept
            merged.unpersist()
        gbt = GBTClassifier(
            featuresCol="_features",
            labelCol="_label",
            weightCol=WEIGHT,
            maxIter=rounds or config["max_iter"],
            maxDepth=max_depth,
            seed=seed,
        )
        assembler = VectorAssembler(inputCols=inputs, outputCol="_features")
        model = gbt.fit(assembler.transform(data))
        return PipelineModel([*([bins] if bins else []), assembler, model])
    finally:
        data.unpersist()


def train_logistic(
    dataset: DataFrame,
    features: Sequence[str],
    label_col: str = "label",
) -> PipelineModel:
    """Plain L2 logistic regression on unscaled features.

    The penalty is half the squared coefficients against the summed log-loss (intercept free),
    which is MLlib's mean-loss objective with ``regParam = 1 / rows``.
    """
    features = list(features)
    data = dataset.select(*[c for c in ("eventId",) if c in dataset.columns], *features, F.col(label_col).cast("double").alias("_label"))
    data = learner_input(data, [*features, "_label"]).persist()
    try:
        rows = data.agg(F.sum(WEIGHT)).first()[0]
        if not rows:
            raise ValueError("no training rows")
        lr = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol=WEIGHT,
            regParam=1.0 / rows,
            elasticNetParam=0.0,
            standardization=False,
            maxIter=200,
            tol=1e-9,
        )
        pipeline = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="_features"), lr])
        return pipeline.fit(data)
    finally:
        data.unpersist()


def model_features(model: PipelineModel) -> list[str]:
    """Feature names recorded in a fitted pipeline."""
    names = {}
    for stage in model.stages:
        if isinstance(stage, Bucketizer):
            names = dict(zip(stage.getOutputCols(), stage.getInputCols()))
        if isinstance(stage, VectorAssembler) or stage.__class__.__name__ == "VectorAssembler":
            return [names.get(c, c) for c in stage.getInputCols()]
    raise ValueError("the model records no feature names")


def predict_scores(model: PipelineModel, dataset: DataFrame, id_col: str = "eventId", keep: Sequence[str] = ()) -> DataFrame:
    """``(eventId, score)`` and the columns to ``keep``: the model's probability of fraud for each dataset row.

    Features are taken by name; a missing feature column is an error.
    """
    features = model_features(model)
    missing = [c for c in features if c not in dataset.columns]
    if missing:
        raise ValueError(f"dataset lacks feature columns {missing}")
    scored = model.transform(dataset.select(id_col, *dict.fromkeys([*features, *keep])))
    return scored.select(id_col, vector_to_array("probability")[1].alias("score"), *keep)


def with_partners(dataset: DataFrame, columns: Sequence[str], salt: str) -> DataFrame:
    """``dataset``, each event once, with ``_partner``: the ``columns`` of an event drawn for it, each event for one other.

    Events are numbered in two random orders by salted hash, and each gets the event that has its number in the other
    order; both numberings are spread over the cluster. They serve all ``columns``, however many there are.
    """
    def order(name: str, *columns: str) -> DataFrame:
        keyed = dataset.select("eventId", *columns, salted_hash("eventId", salt=f"{salt}:{name}").alias("_h"))
        return number_rows(keyed, "_h", ["eventId"], ["eventId", *columns], "_number")

    values = order("from", *columns).select("_number", F.struct(*columns).alias(PARTNER))
    return dataset.join(order("to"), "eventId").join(values, "_number").select(*dataset.columns, PARTNER)


def partner_value(paired: DataFrame, column: str) -> DataFrame:
    """The events of :func:`with_partners`, with their partner's value of ``column`` in place of their own."""
    return paired.withColumn(column, F.col(PARTNER)[column]).drop(PARTNER)


def permuted(dataset: DataFrame, column: str, salt: str) -> DataFrame:
    """``dataset``, each event once, with the values of ``column`` dealt out anew among all events."""
    return partner_value(with_partners(dataset, [column], salt), column)


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline; a path that holds a model already is an error."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(path)


__all__ = [
    "FEATURE_COLUMNS",
    "PRESETS",
    "load_model",
    "model_features",
    "partner_value",
    "permuted",
    "predict_scores",
    "preset_config",
    "save_model",
    "train_gbt",
    "train_logistic",
    "training_features",
    "with_partners",
]
