"""Shared pieces of the recommender jobs: inputs, vectors, serving tables and clusters.

One ``ModelInputs`` per job run computes each piece once.  The artist and
venue serving tables are written to the run folder and read back, which both
fulfils their purpose (they are the tables the lookups serve from) and cuts
the lineage before the driver-side centre pick and the assignments reuse them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigscope.operators import clustering, vectors
from gigscope.session import new_run_dir
from gigscope.sources import sinks, tables


class ModelInputs:
    def __init__(self, spark: SparkSession, data_dir: str, job: str, pages: DataFrame | None = None,
                 run_dir: str | None = None, artist_vectors: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.job = job
        self._pages = pages
        self._run_dir = run_dir
        self._artist_vectors = artist_vectors

    @cached_property
    def run_dir(self) -> str:
        """Where this run writes its tables: the given folder, or a fresh one."""
        return self._run_dir or new_run_dir(self.spark, self.job)

    @cached_property
    def genres(self) -> DataFrame:
        return tables.genres(self.spark, self.data_dir)

    @cached_property
    def dimension(self) -> int:
        """D, the genre dictionary's row count (a small action on a small table)."""
        return self.genres.count()

    @cached_property
    def terms(self) -> DataFrame:
        return tables.artist_terms(self.spark, self.data_dir)

    @cached_property
    def pages(self) -> DataFrame:
        return self._pages if self._pages is not None else tables.event_pages(self.spark, self.data_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.rec_requests(self.spark, self.data_dir)

    @cached_property
    def artist_long(self) -> DataFrame:
        """Long-form artist vectors: the given table, or aggregated from the term history."""
        if self._artist_vectors is not None:
            return self._artist_vectors
        return vectors.artist_vectors(self.terms, self.genres)

    @cached_property
    def artist_features(self) -> DataFrame:
        """The artists table ``(artist_id, feature)``, written keyed by artist id.

        The aggregation already hash-partitions by artist id, so sorting within
        partitions gives key-clustered files without another shuffle.
        """
        df = vectors.artist_features(self.terms, self.genres).sortWithinPartitions("artist_id")
        return sinks.materialize(df, f"{self.run_dir}/artists")

    @property
    def artist_vectors_for_venues(self) -> DataFrame:
        """Artist vectors for the venue side: unpacked from the written artists table
        when a job has one, so the term history is aggregated only once."""
        if "artist_features" in self.__dict__:
            return vectors.unpack(self.artist_features, ["artist_id"])
        return self.artist_long

    @cached_property
    def venue_features(self) -> DataFrame:
        """The venues table, written partitioned by metro id."""
        df = vectors.venue_features(self.pages, self.artist_vectors_for_venues)
        return sinks.materialize(df, f"{self.run_dir}/venues", partition_by=["metro_id"])

    def serving_tables(self) -> tuple[DataFrame, DataFrame]:
        """Write the artists table first, then the venues table built from it."""
        return self.artist_features, self.venue_features

    @cached_property
    def fixed_centres(self) -> list[list[float]]:
        return clustering.fixed_centres(self.artist_features, self.dimension)

    @cached_property
    def artist_clusters(self) -> DataFrame:
        return clustering.assign_clusters(self.artist_features, self.fixed_centres).select(
            "artist_id", "feature", "cluster")

    @cached_property
    def requested_artist_clusters(self) -> DataFrame:
        """Clusters of the artists that requests name, only: the nearest-centre search
        runs over the requested artists instead of the whole artists table."""
        asked = self.requests.where(F.col("artist_id").isNotNull()).select("artist_id").distinct()
        artists = self.artist_features.join(asked, "artist_id", "left_semi")
        return clustering.assign_clusters(artists, self.fixed_centres).select("artist_id", "feature", "cluster")

    @cached_property
    def venue_clusters(self) -> DataFrame:
        self.serving_tables()
        return clustering.assign_clusters(self.venue_features, self.fixed_centres)
