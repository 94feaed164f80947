from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import collect_by_key, column, make_payments
from txrisk.functions import times
from txrisk.operators.features.derived import with_date_features
from txrisk.schema import DATE_FEATURES, TIME

VALID_TIMESTAMPS = [
    "2025-12-24T16:30:13Z",
    "2025-12-24 16:30:13",
    "2025-12-31T23:30:00-04:30",
    "2026-01-01T00:10:00+03:00",
    "2026-01-01T00:10:00-00:30",
    "2024-02-29T00:00:00Z",
    "2026-03-08 02:30:00",
    "1969-12-31T23:59:59Z",
    "9999-12-31T23:59:59Z",
]
INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "2026-02-30T09:15:00Z",
    "2025-02-29T00:00:00Z",
    "2026-13-01T00:00:00Z",
    "0000-01-01 00:00:00",
    "2026-01-01T24:00:00Z",
    "2026-01-01T10:00:60Z",
    "2026-01-01T10:00:00+25:00",
    "2026-01-01T10:00:00+0300",
    "2026-01-01T10:00:00.5Z",
    "2026-01-01t10:00:00z",
    "2026-01-01T10:00:00Z\n",
    " 2026-01-01T10:00:00Z",
    "2026-01-01",
    "２０２６-01-01T10:00:00Z",
]


def timed(spark, timestamps):
    return make_payments(spark, *({TIME: timestamp} for timestamp in timestamps))


def test_valid_timestamps_match_standard_library(spark):
    epoch_seconds = times.to_epoch_seconds(TIME)
    features_df = with_date_features(timed(spark, VALID_TIMESTAMPS))
    utc_df = features_df.selectExpr(
        "*", f"{epoch_seconds} AS at", f"{times.utc_date(epoch_seconds)} AS day"
    )
    rows = collect_by_key(utc_df, TIME)
    for timestamp in VALID_TIMESTAMPS:
        local_time = datetime.fromisoformat(timestamp)
        utc_time = local_time.replace(tzinfo=local_time.tzinfo or UTC).astimezone(UTC)
        assert (rows[timestamp].at, rows[timestamp].day) == (
            utc_time.timestamp(),
            utc_time.date(),
        )
        features = [rows[timestamp][name] for name in DATE_FEATURES]
        assert features == [
            local_time.hour,
            local_time.day,
            local_time.month,
            local_time.year,
        ]


def test_invalid_or_missing_timestamps_return_nulls(spark):
    features_df = with_date_features(timed(spark, [*INVALID_TIMESTAMPS, None]))
    result_df = features_df.selectExpr(
        "time_valid", times.to_epoch_seconds(TIME), *DATE_FEATURES
    ).distinct()
    assert result_df.collect() == [(False, None, None, None, None, None)]


def test_strict_mode_raises_on_malformed_timestamp_but_allows_null(spark):
    accepted_df = with_date_features(
        timed(spark, [VALID_TIMESTAMPS[0], None]), strict=True
    )
    assert column(accepted_df, "transaction_hour") == [16, None]
    with pytest.raises(
        SparkRuntimeException, match="malformed transaction_start_time: unknown"
    ):
        with_date_features(timed(spark, ["unknown"]), strict=True).collect()
