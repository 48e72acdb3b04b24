"""Segment counterparties by line volume and reconciliation outcome."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from crossfoot.sources.scratch import checkpoint

_FEATURES = {
    "log_lines": "ln(lines)",
    "matched_share": "matched_share",
    "register_only_share": "register_only_lines / lines",
    "portal_only_share": "portal_only_lines / lines",
}


def segment_counterparties(
    scorecard_df: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Cluster the scorecard with k-means on standardized features, keeping the lowest-cost run.

    Segments are numbered from 0 in descending order of matched share.
    """
    feature_exprs = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
    features_df = checkpoint(scorecard_df.selectExpr("ctinno", *feature_exprs))
    if features_df.drop("ctinno").distinct().count() < 2:
        return features_df.withColumn("segment", lit(0))
    assembled_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="unscaled"
    ).transform(features_df)
    scaler = StandardScaler(withMean=True, inputCol="unscaled", outputCol="features")
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    candidate_models = (
        KMeans(
            k=num_segments, initSteps=num_segments, maxIter=100, tol=1e-3, seed=seed
        ).fit(scaled_df)
        for seed in range(num_restarts)
    )
    best_model = min(candidate_models, key=lambda model: model.summary.trainingCost)

    matched_shares = [
        center[list(_FEATURES).index("matched_share")]
        for center in best_model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(matched_shares)), key=matched_shares.__getitem__, reverse=True
    )
    segment = (array_position(lit(ranked_clusters), col("prediction")) - 1).cast("int")
    return best_model.transform(scaled_df).select(
        *features_df.columns, segment.alias("segment")
    )
