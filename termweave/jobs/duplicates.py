"""Jobs that detect near-duplicate tracks: the same location entered with different spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.jobs.corpora import TRACKS_SPEC
from termweave.operators.components import connected_components
from termweave.operators.index import select_search_texts
from termweave.operators.joins import lookup_join
from termweave.operators.similarity_join import SimilarityGraph
from termweave.sources.tables import read_table
from termweave.sources.workspace import materialize_with_metrics

SAME_LOCATION_THRESHOLD = 0.7


def similar_track_pairs(
    spark: SparkSession, data_dir: str, threshold: float = SAME_LOCATION_THRESHOLD
) -> DataFrame:
    """Return all track pairs with a trigram similarity of at least ``threshold``, with no false negatives."""
    graph = SimilarityGraph.of(
        select_search_texts(read_table(spark, data_dir, "tracks"), TRACKS_SPEC),
        threshold,
    )
    return graph.pairs().toDF("track_a", "track_b", "similarity")


def cluster_similar_tracks(
    spark: SparkSession, data_dir: str, threshold: float = SAME_LOCATION_THRESHOLD
) -> DataFrame:
    """Cluster tracks into connected components of the similarity graph, each labeled with its minimum track ID.

    Exact duplicates share a single graph node, so no pairs are generated between them.
    """
    tracks_df = read_table(spark, data_dir, "tracks")
    graph = SimilarityGraph.of(select_search_texts(tracks_df, TRACKS_SPEC), threshold)
    components_df = connected_components(graph.links)
    assignments_df, metrics = materialize_with_metrics(
        lookup_join(
            graph.members, components_df, ["node"], graph.most_copies, "left"
        ).selectExpr("row_key AS track_id", "coalesce(root, node) AS root"),
        n_tracks="count(*)",
    )
    clusters_df = assignments_df.groupBy("root").agg(
        F.expr("min(track_id) AS first_id"), F.expr("count(*) AS size")
    )
    return tracks_df.join(
        lookup_join(assignments_df, clusters_df, ["root"], metrics["n_tracks"]),
        "track_id",
        "left",
    ).selectExpr(
        "track_id",
        "coalesce(first_id, track_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


JOBS = (similar_track_pairs, cluster_similar_tracks)
