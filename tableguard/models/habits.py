"""Detect anomalous pushes by comparing them with a per-schema baseline.

The baseline is leave-one-out, so an outlier cannot skew the statistics it is scored against. It is also smoothed with
a prior of a few globally average pushes, which limits false positives for schemas with little history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    floor,
    get,
    hour,
    log1p,
    lower,
    size,
    sqrt,
    struct,
    weekday,
    when,
)

from tableguard.functions import statements as stmt
from tableguard.plans.joins import skew_join
from tableguard.plans.scratch import materialize

PRIOR_PUSHES = 10
_HOURS_PER_BAND = 6
_BANDS_PER_DAY = 24 // _HOURS_PER_BAND
_N_BANDS = 2 * _BANDS_PER_DAY
_MEASURES = ("size", "destructiveness")


def score_pushes(
    scripts: DataFrame, max_z_score: float = 3.0, min_timing_share: float = 0.01
) -> DataFrame:
    """Score each push and list any anomalies in ``reasons``.

    ``size_score`` and ``destructiveness_score`` are z-scores against the baseline, on a log scale.
    ``timing_share`` is the baseline fraction of pushes in the same six-hour weekday or weekend band.
    """
    pushes = materialize(_extract_push_attributes(scripts))
    features = _build_features()
    global_means = pushes.agg(
        struct(*(avg(value).alias(name) for name, value in features.items()))
    ).scalar()
    schema_stats = pushes.groupBy("schema_name").agg(
        count("*").alias("n_pushes"),
        struct(*(F.sum(value).alias(name) for name, value in features.items())).alias(
            "sums"
        ),
    )

    def compute_baseline(name: str) -> Column:
        leave_one_out_sum = col("sums")[name] - features[name]
        return (leave_one_out_sum + PRIOR_PUSHES * col("overall")[name]) / (
            col("n_pushes") - 1 + PRIOR_PUSHES
        )

    def compute_z_score(name: str) -> Column:
        variance = compute_baseline(f"{name}_squared") - compute_baseline(name) ** 2
        return when(
            variance > 1e-9, (features[name] - compute_baseline(name)) / sqrt(variance)
        ).otherwise(0.0)

    scores = {f"{name}_score": compute_z_score(name) for name in _MEASURES}
    scores["timing_share"] = get(
        array(*(compute_baseline(f"band_{band}") for band in range(_N_BANDS))), "band"
    )
    reasons = array(
        *(when(col(f"{name}_score") > max_z_score, name.upper()) for name in _MEASURES),
        when(col("timing_share") < min_timing_share, "TIMING"),
    )
    return (
        skew_join(
            pushes,
            schema_stats.withColumn("overall", global_means),
            ["schema_name"],
            "inner",
        )
        .withColumns(scores)
        .withColumn("reasons", array_compact(reasons))
        .drop("band", "n_pushes", "sums", "overall")
    )


def _extract_push_attributes(scripts: DataFrame) -> DataFrame:
    is_weekend = weekday(col("pushed_at").cast("date")) >= 5
    band = is_weekend.cast("int") * _BANDS_PER_DAY + floor(
        hour("pushed_at") / _HOURS_PER_BAND
    )
    return scripts.withColumn("statements", stmt.split_script(col("sql_text"))).select(
        "script_id",
        lower("schema_name").alias("schema_name"),
        "commit_id",
        "pushed_at",
        size("statements").alias("n_statements"),
        size(F.filter("statements", stmt.destroys_data)).alias("n_destructive"),
        band.cast("int").alias("band"),
    )


def _build_features() -> dict[str, Column]:
    """Build the per-push features that are averaged to form the baseline."""
    measures = dict(zip(_MEASURES, (log1p("n_statements"), log1p("n_destructive"))))
    squares = {f"{name}_squared": value**2 for name, value in measures.items()}
    return (
        measures
        | squares
        | {
            f"band_{band}": (col("band") == band).cast("double")
            for band in range(_N_BANDS)
        }
    )
