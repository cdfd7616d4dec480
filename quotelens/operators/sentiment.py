"""Post sentiment: training rows, tokens, hashed term features, model fit, save, load and scoring.

The model is the MLlib pipeline Tokenizer -> HashingTF (2^18 buckets, raw counts)
-> LogisticRegression (L2 0.001, at most 10 iterations). Scoring uses
``PipelineModel.transform``, which runs on tables and streams alike; features stay
sparse end to end.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens.config import work_dir

NUM_FEATURES = 1 << 18
TEXT_COL = "message"
_SPARSE = T.StructType([
    T.StructField("type", T.ByteType()), T.StructField("size", T.IntegerType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.DoubleType())),
])


def label_value(label: str | Column = "label") -> Column:
    """The label as int when, trimmed and read as a decimal, it is exactly 0 or 1; else NULL."""
    c = F.col(label) if isinstance(label, str) else label
    num = F.trim(c).try_cast("decimal(38,18)")
    return F.when(num == 0, F.lit(0)).when(num == 1, F.lit(1))


def training_rows(raw: DataFrame) -> DataFrame:
    """id, message and integer label of rows with text and a 0/1 label (repeats kept)."""
    return (raw.select("id", "message", label_value("label").alias("label"))
            .where(F.col("message").isNotNull() & F.col("label").isNotNull()))


def tokenizer(input_col: str = TEXT_COL) -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol="words")


def hashing_tf() -> HashingTF:
    return HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES)


def tokens(df: DataFrame, input_col: str = TEXT_COL) -> DataFrame:
    """Add ``words``: lower-cased text split at every single whitespace character."""
    return tokenizer(input_col).transform(df)


def term_buckets(df: DataFrame, input_col: str = TEXT_COL) -> DataFrame:
    """One row per (row, hashed bucket) with its term count, read from the sparse feature vector.

    The vector is exposed through its JSON form (indices and values), so no dense
    262,144-wide array is ever built.
    """
    feats = hashing_tf().transform(tokens(df, input_col))
    sparse = F.from_json(F.to_json(F.struct(F.col("features").alias("v"))),
                         T.StructType([T.StructField("v", _SPARSE)]))["v"]
    return (feats.withColumn("_sv", sparse)
            .select(*[c for c in df.columns],
                    F.explode(F.arrays_zip(F.col("_sv.indices").alias("bucket"),
                                           F.col("_sv.values").alias("tf"))).alias("_b"))
            .select(*df.columns, F.col("_b.bucket").alias("bucket"), F.col("_b.tf").alias("tf")))


def classifier(max_iter: int = 10, reg_param: float = 0.001) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg_param, tol=1e-6, standardization=True,
                              fitIntercept=True, family="binomial", threshold=0.5)


def sentiment_pipeline(max_iter: int = 10, reg_param: float = 0.001) -> Pipeline:
    return Pipeline(stages=[tokenizer(), hashing_tf(), classifier(max_iter, reg_param)])


def fit_sentiment(train: DataFrame, max_iter: int = 10, reg_param: float = 0.001) -> PipelineModel:
    """Fit the pipeline on (message, label) rows."""
    data = train.select(TEXT_COL, F.col("label").cast("double").alias("label"))
    return sentiment_pipeline(max_iter, reg_param).fit(data)


def compare_regularisation(train: DataFrame, candidates: list[float], folds: int = 5, parallelism: int = 4) -> list[tuple[float, int, int]]:
    """(reg_param, predicted rows, right predictions) of each candidate, every row of ``train`` predicted by a model that was fitted without its fold.

    Rows whose texts agree but for case share a fold, as a model that has seen a text would only remember its label.
    """
    work_dir(train.sparkSession)
    rows = train.select(F.pmod(F.xxhash64(F.lower(TEXT_COL)), F.lit(folds)).alias("fold"), TEXT_COL, F.col("label").cast("double").alias("label"))
    rows = hashing_tf().transform(tokens(rows)).select("fold", "features", "label").checkpoint()
    present = [r[0] for r in rows.select("fold").distinct().collect()]

    def right(task: tuple[float, int]) -> tuple[int, int]:
        reg_param, fold = task
        model = classifier(reg_param=reg_param).fit(rows.where(F.col("fold") != fold))
        return tuple(model.transform(rows.where(F.col("fold") == fold)).agg(F.count(F.lit(1)), F.count_if(F.col("prediction") == F.col("label"))).first())

    with ThreadPoolExecutor(parallelism) as pool:
        tasks = [(c, f) for c in candidates for f in present]
        found = dict(zip(tasks, pool.map(right, tasks), strict=True))
    return [(c, sum(found[c, f][0] for f in present), sum(found[c, f][1] for f in present)) for c in candidates]


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save the fitted pipeline with all three stages; an existing path is replaced only when asked."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame, text_col: str = TEXT_COL, keep: list[str] | None = None) -> DataFrame:
    """Add ``prediction`` (1.0 or 0.0 at probability threshold 0.5) for the text in ``text_col``."""
    keep = keep if keep is not None else [c for c in df.columns]
    staged = df.withColumn(TEXT_COL, F.col(text_col)) if text_col != TEXT_COL else df
    out = model.transform(staged)
    return out.select(*keep, "prediction")

