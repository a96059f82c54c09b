"""Streaming announcements of new friend recommendations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit

from placewise.operators.joins import lookup_join
from placewise.operators.proximity import prefilter_nearby_points
from placewise.operators.ranking import last_per_key
from placewise.operators.zones import Zones
from placewise.plans.friend_history import (
    History,
    get_first_recommendations,
    compute_position_spans,
)
from placewise.plans.friends import (
    RADIUS_KM,
    RECENCY_ORDER,
    exclude_contacts,
    pairs_sharing_channel,
)
from placewise.plans.geocoding import compute_message_changes, geocode_message_copies
from placewise.plans.social import PAIR_KEYS, subscriptions
from placewise.plans.stays import with_sender
from placewise.sources import schemas
from placewise.sources.schemas import DATE, DOUBLE, TIMESTAMP, LONG, STRING
from placewise.sources.scratch import materialize
from placewise.sources.tables import Table, partition_by_month
from placewise.streaming.job import StreamJob

PAIRS = schemas.struct(user_left=STRING, user_right=STRING)
ANNOUNCEMENTS = schemas.struct(PAIRS, load_date=DATE, zone_id=LONG)
CHANNELS = schemas.struct(user_id=STRING, channel_id=STRING)
MESSAGES = schemas.struct(
    message_id=LONG,
    distance_km=DOUBLE,
    zone_id=LONG,
    date=DATE,
    event_datetime=TIMESTAMP,
    user_id=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
)


class FriendAnnouncements(StreamJob):
    """Announce each user pair once, after the first delivery that qualifies it as a recommendation.

    Pairs already recommended from historical data are not announced. A pair can only become eligible
    when a user moves or subscribes, so only those users are paired with their neighbours.
    """

    source_schema = schemas.DELIVERIES
    needs_whole_deliveries = True

    def __init__(self, spark: SparkSession, folder: str, zones: Zones):
        super().__init__(spark, folder)
        self.zones = zones
        self.announcements = self.table("announcements", ANNOUNCEMENTS)
        self.known_pairs = self.table("known_pairs", PAIRS, keys=["user_left"])
        self.positions = self.table(
            "positions", MESSAGES, keys=["user_id", "message_id"]
        )
        self.messages = self.table(
            "messages",
            MESSAGES,
            partition_by_month("date"),
            keys=["message_id", "user_id"],
        )
        self.channels = self.table("channels", CHANNELS, keys=["user_id"])
        self.contacts = self.table("contacts", PAIRS, keys=["user_left"])

    def load_history(self, events: DataFrame) -> None:
        """Bootstrap state from the event log before the first run. Idempotent."""
        if self.known_pairs.has("history"):
            return
        history = History.of(events, self.zones)
        self.messages.append("history", history.messages)
        self.channels.append("history", history.channels)
        self.contacts.append("history", history.contacts)
        self.positions.append("history", _get_latest_messages(self.messages.read()))
        candidate_pairs = pairs_sharing_channel(
            self.zones.describe(self.positions.read()), self.channels.read()
        )
        self.known_pairs.append(
            "history", exclude_contacts(candidate_pairs, self.contacts.read())
        )

    def merge(self, batch: DataFrame, change: str) -> None:
        incoming = History.of(batch, self.zones)
        if not self.messages.has(change):
            positions_committed = self.positions.has(change)
            messages = materialize(incoming.messages)
            existing_versions = materialize(
                self.messages.rows_with(messages.select("message_id"))
            )
            message_changes = materialize(
                compute_message_changes(existing_versions, messages)
            )
            upserts, superseded = (
                message_changes.filter(f"is_removed = {flag}").drop("is_removed")
                for flag in (False, True)
            )
            if not positions_committed:
                affected_users, stored_messages = self._affected(
                    batch, existing_versions
                )
                if not self.known_pairs.has(change):
                    self._announce(batch, affected_users, stored_messages, change)
                retained = lookup_join(
                    stored_messages,
                    superseded.select("message_id"),
                    ["message_id"],
                    "left_anti",
                )
                latest = lookup_join(
                    _get_latest_messages(retained.unionByName(upserts)),
                    affected_users,
                    ["user_id"],
                    "left_semi",
                )
                self.positions.update(change, added=latest, removed=affected_users)
            self.messages.update(
                change, added=upserts, removed=superseded.select("date", "message_id")
            )
        _append_new_rows(self.channels, change, incoming.channels)
        _append_new_rows(self.contacts, change, incoming.contacts)

    def result(self) -> DataFrame:
        return self.announcements.read()

    def _affected(
        self, batch: DataFrame, existing_versions: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the users whose position or channels may change, and the stored messages needed to locate them.

        Older messages are needed only if a user's latest message may be superseded by a duplicate with the same ID.
        """
        users_to_recompute = materialize(
            self.positions.rows_with(existing_versions.select("message_id")).select(
                "user_id"
            )
        )
        active_user_dfs = (
            df.select("user_id")
            for df in (geocode_message_copies(batch, self.zones), subscriptions(batch))
        )
        affected_users = materialize(
            with_sender(
                reduce(DataFrame.union, active_user_dfs, users_to_recompute)
            ).distinct()
        )
        messages = existing_versions.union(
            self.positions.rows_with(affected_users)
        ).union(self.messages.rows_with(users_to_recompute))
        return affected_users, materialize(messages.distinct())

    def _announce(
        self,
        batch: DataFrame,
        affected_users: DataFrame,
        stored_messages: DataFrame,
        change: str,
    ) -> None:
        load_dates = sorted(
            load_date for (load_date,) in batch.select("load_date").distinct().collect()
        )
        load_date_array = lit(load_dates).cast("array<date>")
        indexed_batch = batch.withColumn(
            "since", array_position(load_date_array, col("load_date")).cast("int")
        )
        spans = compute_position_spans(
            stored_messages, indexed_batch, self.zones, len(load_dates)
        )
        affected_spans = materialize(
            lookup_join(spans, affected_users, ["user_id"], "left_semi")
        )
        neighbours = lookup_join(
            prefilter_nearby_points(affected_spans, self.positions.read(), RADIUS_KM),
            affected_users,
            ["user_id"],
            "left_anti",
        )
        full_span = {"since": lit(0), "until": lit(len(load_dates) + 1)}
        neighbour_spans = materialize(
            neighbours.withColumns(full_span).select(*affected_spans.columns)
        )

        candidate_users = affected_users.union(neighbour_spans.select("user_id"))
        contacts = self.contacts.rows_with(candidate_users.toDF("user_left"))
        history = History(
            stored_messages, self.channels.rows_with(candidate_users), contacts
        )
        pairs = materialize(
            get_first_recommendations(
                history, indexed_batch, affected_spans, neighbour_spans
            ).filter("since > 0")
        )
        new_pairs = materialize(
            pairs.join(
                self.known_pairs.rows_with(pairs.select(*PAIR_KEYS)),
                list(PAIR_KEYS),
                "left_anti",
            )
        )
        self.announcements.append(
            change,
            new_pairs.withColumn("load_date", get(load_date_array, col("since") - 1)),
        )
        self.known_pairs.append(change, new_pairs)


def _get_latest_messages(messages: DataFrame) -> DataFrame:
    return last_per_key(with_sender(messages), ["user_id"], RECENCY_ORDER)


def _append_new_rows(table: Table, change: str, rows: DataFrame) -> None:
    if not table.has(change):
        rows = materialize(rows)
        table.append(
            change, rows.join(table.rows_with(rows), rows.columns, "left_anti")
        )
