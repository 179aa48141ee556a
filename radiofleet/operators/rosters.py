"""Roster membership, frame encoding, and accuracy checks of sent rosters against the active devices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiofleet.functions.clock import SECOND
from radiofleet.functions.frames import (
    address_to_hex,
    device_address,
    has_type,
    roster_addresses,
    build_roster_frame,
    roster_peer_count,
)
from radiofleet.functions.numeric import floor_div
from radiofleet.operators.presence import count_active, frame_periods, log_periods
from radiofleet.operators.registry import registered_periods
from radiofleet.operators.uplinks import valid_uplinks
from radiofleet.protocol import (
    DEVICE_KEY,
    DISCOVER,
    PRESENCE_TTL_S,
    ROSTER,
    ROSTER_CAPACITY,
)
from radiofleet.scale.joins import null_safe_join
from radiofleet.sources.scratch import materialize

_BUCKET_KEY = ["network_id", "bucket"]
_BUCKET_US = PRESENCE_TTL_S * SECOND
_REQUEST_COLUMN_RENAMES = {"seq": "request_seq", "device_id": "requester_id"}


def _assign_time_buckets(
    requests: DataFrame, periods: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a time bucket to each request, and explode periods into one candidate peer per overlapping bucket.

    Joining on the bucket matches a request only with nearby periods, so the cost scales with roster size.
    """
    buckets = F.sequence(
        floor_div(F.col("first_us"), _BUCKET_US),
        floor_div(F.col("until_us") - 1, _BUCKET_US),
    )
    address = device_address(F.col("device_id")).alias("address")
    peer = F.struct("registered", "device_id", address, "first_us", "until_us")
    candidates = periods.select(
        "network_id", peer.alias("peer"), F.explode(buckets).alias("bucket")
    )
    return requests.withColumn("bucket", floor_div(F.col("us"), _BUCKET_US)), candidates


def _stays_registered(peer: Column) -> Column:
    """Check whether a candidate peer is still registered after the request's TTL eviction sweep."""
    request_us = F.col("us")
    return (
        (peer["first_us"] <= request_us)
        & (request_us < peer["until_us"])
        & (peer["registered"] <= F.col("at"))
    )


def build_roster_frames(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """Build the roster ``payload`` for each request that triggers eviction, given the ``registered_periods``.

    Each bucket's candidates are sorted and encoded once, into an array about the size of the resulting frames,
    and each request filters that array. Device IDs can be long, so the array identifies devices by their
    registration order key instead.
    """
    requests, candidates = _assign_time_buckets(requests, periods)
    encoded_peer = F.col("peer").withField(
        "digits", address_to_hex(F.col("peer.address"))
    )
    bucket_peers = (
        candidates.filter("peer.address IS NOT NULL")
        .join(requests, _BUCKET_KEY, "left_semi")
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.sort_array(
                F.collect_list(encoded_peer.dropFields("device_id", "address"))
            ).alias("candidates")
        )
    )
    requester_periods = candidates.select(
        *_BUCKET_KEY, "peer.device_id", F.col("peer").alias("own")
    )
    requesters = requests.join(requester_periods, [*_BUCKET_KEY, "device_id"]).filter(
        _stays_registered(F.col("own"))
    )
    peers = F.filter(
        "candidates",
        lambda peer: _stays_registered(peer)
        & (peer.registered != F.col("own.registered")),
    )
    payload = build_roster_frame(peers["digits"]).alias("payload")
    return null_safe_join(requesters, bucket_peers, _BUCKET_KEY, "left").select(
        "seq", *DEVICE_KEY, "ts", payload
    )


def with_roster_counts(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """Add each request's active peer count (``expected``), addressable peer count (``found``) and ``success``."""
    is_addressable = device_address(F.col("device_id")).isNotNull()
    active_counts = count_active(
        requests,
        periods,
        ["network_id"],
        {"expected": F.lit(True), "found": is_addressable},
    )
    # A request marks its own sender as active, so subtract the sender from the counts.
    return active_counts.withColumns(
        {
            "expected": F.col("expected") - 1,
            "found": F.col("found") - is_addressable.cast("int"),
        }
    ).withColumn("success", (F.col("expected") == 0) | (F.col("found") > 0))


def _requests_and_periods(frames: DataFrame, ttl_s: int) -> tuple[DataFrame, DataFrame]:
    """Return the DISCOVER requests and the ``registered_periods``, assuming every request gets a roster."""
    requests = materialize(valid_uplinks(frames, type_code=DISCOVER))
    return requests, registered_periods(frame_periods(frames, ttl_s), requests)


def roster_members(
    frames: DataFrame, ttl_s: int = PRESENCE_TTL_S, requests_per_salt: int = 32
) -> DataFrame:
    """Return the other active devices for each DISCOVER, numbered from 0 in registration order.

    The join is salted to handle skewed buckets: each salt gets about ``requests_per_salt`` requests and a replica of
    the bucket's peers. The replicated rows are fewer than the output rows by that factor, and do not affect the result.
    """
    requests, candidates = _assign_time_buckets(*_requests_and_periods(frames, ttl_s))
    salt_counts = requests.groupBy(*_BUCKET_KEY).agg(
        F.ceil(F.count("*") / requests_per_salt).alias("salts")
    )
    # The join fans out, so set the partition count explicitly to stop AQE from coalescing by input size.
    num_partitions = int(frames.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_key = [*_BUCKET_KEY, "salt"]

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            null_safe_join(df, salt_counts, _BUCKET_KEY)
            .selectExpr(*df.columns, f"{salt_expr} AS salt")
            .repartition(num_partitions, *join_key)
        )

    # The window's partition key includes the join key, so it reuses the join's partitioning and avoids a shuffle.
    position = (
        F.row_number().over(
            Window.partitionBy(*join_key, "seq").orderBy("peer.registered")
        )
        - 1
    )
    is_member = _stays_registered(F.col("peer")) & (
        F.col("peer.device_id") != F.col("device_id")
    )
    peers = add_salt(candidates, "explode(sequence(0, salts - 1))")
    members = (
        add_salt(requests, "pmod(xxhash64(seq), salts)")
        .join(peers, join_key)
        .filter(is_member)
    )
    return members.select(
        F.col("seq").alias("request_seq"),
        position.alias("position"),
        "network_id",
        F.col("device_id").alias("requester_id"),
        F.col("peer.device_id").alias("peer_device_id"),
        "peer.address",
    )


def pack_rosters(frames: DataFrame, ttl_s: int = PRESENCE_TTL_S) -> DataFrame:
    """Return the hex-encoded roster frame that answers each DISCOVER, and its size in bytes."""
    requests, periods = _requests_and_periods(frames, ttl_s)
    return (
        build_roster_frames(requests, materialize(periods))
        .withColumns(
            {
                "frame_hex": F.hex("payload"),
                "payload_size_bytes": F.octet_length("payload"),
            }
        )
        .drop("ts", "payload")
        .withColumnsRenamed(_REQUEST_COLUMN_RENAMES)
    )


def roster_outcomes(frames: DataFrame, ttl_s: int = PRESENCE_TTL_S) -> DataFrame:
    """Return each DISCOVER's active and addressable peer counts, with success and capacity overflow flags."""
    return (
        with_roster_counts(
            valid_uplinks(frames, type_code=DISCOVER), frame_periods(frames, ttl_s)
        )
        .select("seq", *DEVICE_KEY, "expected", "found", "success")
        .withColumn("overflow", F.col("found") > ROSTER_CAPACITY)
        .withColumnsRenamed(_REQUEST_COLUMN_RENAMES)
    )


def _sent_rosters(downlinks: DataFrame, *columns: str) -> DataFrame:
    return (
        downlinks.filter(has_type(F.col("payload"), ROSTER))
        .select("downlink_id", "payload", *columns)
        .distinct()
    )


def explode_rosters(downlinks: DataFrame) -> DataFrame:
    """Explode each sent roster into one row per peer, numbered from 0, as the receiving device decodes it."""
    peers = F.posexplode(roster_addresses(F.col("payload"))).alias(
        "position", "address"
    )
    return (
        _sent_rosters(downlinks, *DEVICE_KEY)
        .select("*", peers)
        .select("downlink_id", "position", *DEVICE_KEY, "address")
    )


def roster_discovery_accuracy(downlinks: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare the number of peers listed in each run's rosters with the number configured for the run."""
    size_counts = (
        _sent_rosters(downlinks, "run_id")
        .groupBy("run_id", roster_peer_count(F.col("payload")).alias("found"))
        .count()
    )
    expected_peers = runs.filter("device_count >= 1").select(
        "run_id", (F.col("device_count") - 1).alias("expected")
    )
    roster_count = F.sum("count")
    complete_count = F.sum(
        (F.col("found") >= F.col("expected")).cast("int") * F.col("count")
    )
    return (
        size_counts.join(expected_peers, "run_id", "left")
        .groupBy("run_id")
        .agg(
            roster_count.alias("rosters"),
            F.sum((F.col("found") == 0).cast("int") * F.col("count")).alias(
                "empty_rosters"
            ),
            (F.sum(F.col("found") * F.col("count")) / roster_count).alias("mean_found"),
            F.max("expected").alias("expected"),
            (100.0 * complete_count / roster_count).alias("complete_pct"),
        )
    )


def roster_missed_peers(
    downlinks: DataFrame, log: DataFrame, ttl_s: int = PRESENCE_TTL_S
) -> DataFrame:
    """Check each sent roster against the devices that were active at the time, according to its run's log.

    ``missed`` counts addressable peers that were active but not listed, and ``phantom`` counts listed addresses
    with no active peer. To avoid joining rosters to individual devices, each active device is counted under
    three keys (all devices, its address, its device ID), and each roster looks up the counts it needs.
    """
    address = device_address(F.col("device_id"))
    total_key = F.lit("everyone")
    no_address_key = F.lit("no address")
    address_key = F.coalesce(address.cast("string"), no_address_key)
    device_id_key = F.concat(F.lit("device "), "device_id")

    periods = log_periods(log, ttl_s).withColumn(
        "tally", F.explode(F.array(total_key, address_key, device_id_key))
    )
    listed_addresses = F.array_distinct(roster_addresses(F.col("payload"))).cast(
        "array<string>"
    )
    lookups = _sent_rosters(downlinks, "run_id", "device_id", "ts").select(
        "downlink_id",
        "run_id",
        "device_id",
        F.unix_micros("ts").alias("us"),
        F.explode(
            F.concat(
                F.array(total_key, no_address_key, device_id_key), listed_addresses
            )
        ).alias("tally"),
    )
    active_counts = count_active(
        lookups, periods, ["run_id", "tally"], {"devices": F.lit(True)}
    )

    lookup_key = F.col("tally")
    peer_count = F.col("peers")
    receiver_count = F.max(F.when(lookup_key == device_id_key, F.col("devices"))).over(
        Window.partitionBy("downlink_id")
    )
    is_listed = ~lookup_key.isin(total_key, no_address_key, device_id_key)
    active_peer_count = F.sum(F.when(lookup_key == total_key, peer_count))
    unaddressable_count = F.sum(F.when(lookup_key == no_address_key, peer_count))
    return (
        active_counts.withColumn(
            "receiver",
            F.when(lookup_key.isin(total_key, address_key), receiver_count).otherwise(
                0
            ),
        )
        .withColumn("peers", F.col("devices") - F.col("receiver"))
        .groupBy("downlink_id", "run_id")
        .agg(
            F.count_if(is_listed).alias("listed"),
            active_peer_count.alias("heard"),
            (
                active_peer_count
                - unaddressable_count
                - F.sum(F.when(is_listed, peer_count).otherwise(0))
            ).alias("missed"),
            unaddressable_count.alias("unaddressable"),
            F.count_if(is_listed & (peer_count == 0)).alias("phantom"),
        )
    )
