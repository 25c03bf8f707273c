"""Streaming jobs over incoming repo snapshots and language rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct

from snapmart.functions.repos import is_active, popularity_tier
from snapmart.plans.growth import SPIKE_DAYS, daily_topic_totals, snapshot_deltas
from snapmart.plans.language_history import join_snapshot_languages
from snapmart.runtime import discard_materialized, materialize
from snapmart.sources.warehouse import (
    DATE_COLUMN,
    LANGUAGES,
    REPOS,
    with_date_partition,
)
from snapmart.streaming.live import MICRO_BATCH, LiveTable, expand_dates


class CurrentRepos(LiveTable):
    """Active repos with their latest metrics and first-seen timestamp.

    Archived repos stay in the stored table as tombstones, so a late older row cannot restore them.
    """

    name = "current_repos"
    inputs = (REPOS,)
    _SHOWN = ("full_name", "source_topic", "stars", "forks", "snapshot_at")

    def select(self, repos_df: DataFrame) -> DataFrame:
        first_seen = col("snapshot_at").alias("first_seen_at")
        return repos_df.select("repo_id", *self._SHOWN, "is_archived", first_seen)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.upserted("repos", self._merge).upsert(batch_df)

    def read(self) -> DataFrame:
        active_df = self.store.upserted("repos", self._merge).read().filter(is_active())
        tier = popularity_tier().alias("popularity_tier")
        return active_df.select("repo_id", *self._SHOWN, tier, "first_seen_at")

    def _merge(self, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("repo_id").agg(
            max_by(struct(*self._SHOWN, "is_archived"), "snapshot_at").alias("latest"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        return merged_df.select("repo_id", "latest.*", "first_seen_at")


class DailyTopicTotals(LiveTable):
    """Active repo and star totals per date and topic, corrected for reruns and late data.

    Each micro-batch retracts its repos' previous contributions and adds their updated ones.
    """

    name = "daily_topic_totals"
    inputs = (REPOS,)
    _KEY = (DATE_COLUMN, "source_topic")
    _SUMS = ("repo_count", "total_stars", "very_popular_repos")

    def select(self, repos_df: DataFrame) -> DataFrame:
        columns = ["repo_id", "snapshot_at", "source_topic", "stars", "is_archived"]
        return with_date_partition(repos_df.select(*columns))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        logged_df, batch_dates = self.log_arrivals(batch_df, batch_id)
        totals_table = self.results("topic_totals", *self._KEY)
        updated_df = daily_topic_totals(logged_df)
        if totals_table.exists():
            previous_df = daily_topic_totals(
                logged_df.filter(col(MICRO_BATCH) < batch_id)
            )
            stored_df = totals_table.read().filter(
                col(DATE_COLUMN).isin(sorted(batch_dates))
            )
            updated_df = self._corrected(stored_df, previous_df, updated_df, batch_id)
        totals_table.upsert(updated_df.withColumn(MICRO_BATCH, lit(batch_id)))

    def read(self) -> DataFrame:
        totals_df = self.results("topic_totals", *self._KEY).read()
        return totals_df.filter(col("repo_count") > 0).drop(MICRO_BATCH)

    def _corrected(
        self,
        stored_df: DataFrame,
        previous_df: DataFrame,
        updated_df: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return new totals for the affected keys, skipping any this micro-batch already wrote."""
        deltas_df = updated_df.unionByName(
            previous_df.withColumns({name: -col(name) for name in self._SUMS})
        )
        stored_batch_id = col(MICRO_BATCH)
        needs_update = bool_or(stored_batch_id.isNull()) & ~bool_or(
            stored_batch_id.eqNullSafe(batch_id)
        )
        return (
            stored_df.unionByName(deltas_df, allowMissingColumns=True)
            .groupBy(*self._KEY)
            .agg(
                *[F.sum(name).alias(name) for name in self._SUMS],
                needs_update.alias("due"),
            )
            .filter("due")
            .drop("due")
        )


class StarSpikes(LiveTable):
    """Alerts for snapshots in which a repo's star count spiked.

    An alert invalidated by a late snapshot stays in the stored table with `is_spike` false, so
    downstream consumers can see that it was retracted.
    """

    name = "star_spikes"
    inputs = (REPOS,)
    _KEY = ("repo_id", "snapshot_at", DATE_COLUMN)

    def select(self, repos_df: DataFrame) -> DataFrame:
        return with_date_partition(
            repos_df.select("repo_id", "snapshot_at", "full_name", "stars")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A snapshot affects alerts up to SPIKE_DAYS later, and those need an equally long lookback.
        logged_df, batch_dates = self.log_arrivals(batch_df, batch_id, SPIKE_DAYS)
        is_affected = col(DATE_COLUMN).isin(
            sorted(expand_dates(batch_dates, 0, SPIKE_DAYS))
        )
        deltas_df = with_date_partition(snapshot_deltas(logged_df))
        alerts_table = self.results("spikes", *self._KEY)
        if alerts_table.exists():
            raised_df = alerts_table.versions().select(
                *self._KEY, lit(True).alias("raised")
            )
            deltas_df = deltas_df.join(raised_df, list(self._KEY), "left").filter(
                "is_spike OR raised"
            )
        else:
            deltas_df = deltas_df.filter("is_spike")
        updates_df = deltas_df.filter(is_affected).drop("raised")
        alerts_table.upsert(updates_df.withColumn(MICRO_BATCH, lit(batch_id)))

    def read(self) -> DataFrame:
        return self._alerts(standing=True)

    def withdrawn(self) -> DataFrame:
        """Return alerts that were raised and later retracted, with their corrected metrics."""
        return self._alerts(standing=False)

    def _alerts(self, standing: bool) -> DataFrame:
        alerts_df = self.results("spikes", *self._KEY).read()
        return alerts_df.filter(col("is_spike") == standing).drop(
            "is_spike", DATE_COLUMN, MICRO_BATCH
        )


class RepoLanguageJoin(LiveTable):
    """Repo snapshots joined to the language rows fetched within the following hour.

    A joined row is written by the first micro-batch in which both sides are available, to that
    micro-batch's own partition. Duplicate input rows and replays therefore cannot add it again.
    """

    name = "repo_language_join"
    inputs = (REPOS, LANGUAGES)
    _OF_REPO = ("stars", "source_topic")
    _OF_LANGUAGE = ("language", "pct")

    def select(self, repos_df: DataFrame, languages_df: DataFrame) -> DataFrame:
        key_columns = ["repo_id", "snapshot_at"]
        combined_df = repos_df.select(
            *key_columns, *self._OF_REPO, lit(REPOS).alias("side")
        ).unionByName(
            languages_df.select(
                *key_columns, *self._OF_LANGUAGE, lit(LANGUAGES).alias("side")
            ),
            allowMissingColumns=True,
        )
        return with_date_partition(combined_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        logged_df, _ = self.log_arrivals(batch_df, batch_id, reach=1)
        # The join reads its input several times, so materialize it to filter the log only once.
        join_input_df = materialize(logged_df) if batch_id else logged_df

        def select_side(name: str, columns: tuple[str, ...]) -> DataFrame:
            side_df = join_input_df.filter(col("side") == name)
            return side_df.select("repo_id", "snapshot_at", *columns, MICRO_BATCH)

        pairs_df = join_snapshot_languages(
            select_side(REPOS, self._OF_REPO),
            select_side(LANGUAGES, self._OF_LANGUAGE),
            MICRO_BATCH,
        )
        new_pairs_df = pairs_df.filter(col(MICRO_BATCH) == batch_id)
        self.store.table("pairs", MICRO_BATCH).replace(new_pairs_df, shuffle=False)
        discard_materialized(join_input_df)

    def read(self) -> DataFrame:
        pairs_df = self.store.table("pairs", MICRO_BATCH).read()
        return pairs_df.select(
            "repo_id",
            "repo_snapshot_at",
            "language",
            "language_snapshot_at",
            *self._OF_REPO,
            "pct",
        )
