from datetime import UTC, datetime

import pytest

from tests.helpers import (
    PARTNER_HEADER,
    assert_same_rows,
    column,
    make_csv_line,
    read_pandas_table,
)
from txrisk.cli import main
from txrisk.functions import times
from txrisk.schema import TIME
from txrisk.sources.tables import normalize_payment_schema, table_stream_path
from txrisk.storage.tables import create_small_table


def test_trains_from_csv_export_and_scores_stream(spark, tiny_data, tmp_path, capsys):
    export = read_pandas_table(tiny_data, "payments").rename(
        columns={"transaction_value": "value"}
    )
    export = export.rename(columns=lambda name: name.title().replace("_", ""))
    export.to_csv(tmp_path / "export.csv", index=False)
    models = str(tmp_path / "models")
    sink = str(tmp_path / "sink")

    main(
        [
            "train",
            str(tmp_path / "export.csv"),
            models,
            "--format",
            "csv",
            "--candidates",
            "tree",
        ]
    )
    assert "1-1" in capsys.readouterr().out
    source = table_stream_path(tiny_data, "score_requests")
    main(
        ["score-stream", source, f"{models}/registry", sink, str(tmp_path / "progress")]
    )
    responses = spark.read.parquet(f"{sink}/responses")
    assert responses.count() > 100 and set(column(responses, "model_version")) == {1}


def test_query_command_saves_result(spark, tiny_data, tmp_path):
    main(["query", "class_weights", tiny_data, "--save", str(tmp_path / "weights")])
    assert spark.read.parquet(str(tmp_path / "weights")).count() == 2


@pytest.mark.parametrize("kind, zone", [("timestamp", UTC), ("timestamp_ntz", None)])
def test_schema_normalization_accepts_timestamp_types(spark, kind, zone):
    timestamp = datetime(2026, 1, 2, 3, 4, 5, 600)
    schema = (
        f"TransactionId int, CustomerId int, Amount int, TransactionStartTime {kind}"
    )
    export = create_small_table(
        spark, [(1, 2, 3, timestamp.replace(tzinfo=zone))], schema
    )
    [(seconds,)] = (
        normalize_payment_schema(export)
        .selectExpr(times.to_epoch_seconds(TIME))
        .collect()
    )
    assert seconds == int(timestamp.replace(tzinfo=UTC).timestamp())
    with pytest.raises(ValueError, match="amount"):
        normalize_payment_schema(export.drop("Amount"))


def test_labelling_training_and_partner_scoring_end_to_end(spark, tiny_data, tmp_path):
    payments = f"{tiny_data}/payments.parquet"
    cards = f"{tiny_data}/model_registry.parquet"
    (tmp_path / "partners").mkdir()
    (tmp_path / "partners/a.csv").write_text(
        f"{PARTNER_HEADER}\n{make_csv_line('t1')}\n"
    )
    for command in (
        f"training-table {payments} {tmp_path}/table",
        f"label {payments} {tmp_path}/table {tmp_path}/labelled",
        f"train-features {tmp_path}/table/rows {tmp_path}/models --candidates tree",
        f"backtest {payments} {tiny_data}/risk_labels.parquet {cards} {tmp_path}/report",
        f"ingest {tmp_path}/partners {tmp_path}/store --partner-names",
        f"score-files {tmp_path}/partners {tmp_path}/lost {tmp_path}/scored --fallback {cards}",
    ):
        main(command.split())

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    labels = (
        read_output(name)["transaction_id", "is_high_risk"]
        for name in ("labelled", "table/rows")
    )
    assert_same_rows(*labels)
    assert (tmp_path / "models/fallback/payer_risk/version=1").exists()
    assert read_output("report/payer_risk/revision=1").where("roc_auc > 0").count() > 1
    for name in ("store/load=1/records", "scored/decisions/revision=1"):
        assert column(read_output(name), "transaction_id") == ["t1"]
