"""Model tests using held-out sessions, brute-force reference results and synthetic cases."""

from __future__ import annotations

from collections import Counter
from math import log2

import numpy as np
import pytest

from fieldfold import read_fields
from fieldfold.expected import expand_subqueries
from fieldfold.models import peers, surprise
from fieldfold.operators import joins
from fieldfold.plans import learning
from tests.compare import assert_matches_sql
from tests.helpers import STORED_AT, field_rows, make_fields, collect_sorted_rows
from tests.odd_tables import build_tables, write_tables


def split_sql(label: str) -> str:
    return f"CASE WHEN {label} IS NULL THEN 'unlabelled' WHEN session_id % 5 = 0 THEN 'test' ELSE 'train' END AS subset"


def test_verdict_classifier_auc_on_held_out_sessions(spark, sample_dir):
    test_pdf = (
        learning.verdict_classifier(spark, sample_dir)
        .where("subset = 'test'")
        .toPandas()
    )
    malicious_scores, benign_scores = (
        test_pdf.score[test_pdf.label == label].to_numpy() for label in (1, 0)
    )
    assert len(test_pdf) >= 150
    assert (malicious_scores[:, None] > benign_scores).mean() >= 0.9


def test_verdict_classifier_has_no_label_leakage_and_saved_model_reproduces_scores(
    spark, odd_dir, tmp_path
):
    result_df = learning.verdict_classifier(spark, odd_dir, str(tmp_path / "out"))
    labels_sql = f"""
        SELECT session_id, arg_max(malicious, verdict_id) AS label, {split_sql("label")}
        FROM $sessions LEFT JOIN session_verdicts USING (session_id) GROUP BY session_id"""
    assert_matches_sql(result_df.drop("score"), expand_subqueries(labels_sql), odd_dir)
    expected_scores = pytest.approx(
        dict(collect_sorted_rows(result_df, "session_id", "score")), abs=1e-9
    )
    assert result_df.where("score BETWEEN 0 AND 1").count() == result_df.count()

    model_path = str(tmp_path / "out/model")
    assert (
        dict(
            collect_sorted_rows(
                learning.score_with_saved_model(read_fields(spark, odd_dir), model_path)
            )
        )
        == expected_scores
    )
    assert (
        0
        < learning.score_with_saved_model(
            make_fields(spark, (1, "new.key", None)), model_path
        )
        .first()
        .score
        < 1
    )

    tables = build_tables()
    tables["session_verdicts"] += [
        (1000 + session_id, session_id, 1, STORED_AT) for session_id in range(0, 700, 5)
    ]
    relabelled_df = learning.verdict_classifier(
        spark, write_tables(tmp_path / "data", tables)
    )
    assert (
        dict(collect_sorted_rows(relabelled_df, "session_id", "score"))
        == expected_scores
    )


def test_service_inference_accuracy_on_held_out_sessions(spark, sample_dir):
    test_pdf = (
        learning.service_inference(spark, sample_dir)
        .where("subset = 'test'")
        .toPandas()
    )
    assert len(test_pdf) >= 500
    assert (test_pdf.known_service == test_pdf.predicted_service).mean() >= 0.9


def test_service_is_predicted_for_every_network_session(spark, odd_dir):
    result_df = learning.service_inference(spark, odd_dir)
    known_services_sql = f"""
        SELECT session_id,
            nullif(CASE WHEN regexp_full_match(v['service'], '[0-9]{{1,18}}') THEN v['service']::BIGINT END, 0)
                AS known_service,
            {split_sql("known_service")}
        FROM $sessions WHERE v['direction'] IS NOT NULL"""
    assert_matches_sql(
        result_df.drop("predicted_service"),
        expand_subqueries(known_services_sql),
        odd_dir,
    )
    assert set(collect_sorted_rows(result_df, "predicted_service")) <= set(
        collect_sorted_rows(result_df.where("subset = 'train'"), "known_service")
    )


@pytest.mark.parametrize(
    "services, predicted",
    [({1: "22", 5: "80", 10: "80", 2: "0"}, 22), ({5: "80"}, None)],
)
def test_service_inference_fits_on_training_split_only(
    spark, tmp_path, services, predicted
):
    records = [
        row
        for n, service in services.items()
        for row in ((n, "direction", "x"), (n, "service", service))
    ]
    result_df = learning.service_inference(
        spark, write_tables(tmp_path, {"meta_fields": field_rows(*records)})
    )
    assert collect_sorted_rows(result_df, "predicted_service") == [(predicted,)] * len(
        services
    )


def test_peer_feature_vectors_have_one_dimension_per_program(spark):
    counts_df = spark.range(1000).selectExpr(
        "string(id % 2) AS host", "string(id) AS program", "3 AS launches"
    )
    first, second = (
        row.features for row in peers._build_feature_vectors(counts_df).collect()
    )
    assert (first.size, first.numNonzeros(), first.dot(second)) == (1000, 500, 0)


def test_single_host_forms_one_peer_group(spark, tmp_path):
    launch_rows = field_rows(
        (1, "action", "createprocess"), (1, "alias.host", "H"), (1, "filename.dst", "a")
    )
    groups_df = learning.host_peer_groups(
        spark, write_tables(tmp_path, {"meta_fields": launch_rows})
    )
    assert collect_sorted_rows(groups_df) == [("h", 1, 0, 0)]


def test_injected_outliers_are_detected_and_explained(spark, tmp_path):
    sessions = {
        n: {
            "sessionid": str(n),
            "direction": "inbound",
            "client": "usual",
            "query": f"q={n}",
        }
        for n in range(300)
    }
    sessions |= {n: {"event.time": str(n), "client": "odd"} for n in range(300, 400)}
    sessions[1]["client"] = "odd"
    sessions[2]["rare.key"] = None
    del sessions[3]["client"]
    records = [
        (session_id, *pair)
        for session_id, fields in sessions.items()
        for pair in fields.items()
    ]
    scores_df = learning.session_outlier_scores(
        spark, write_tables(tmp_path, {"meta_fields": field_rows(*records) * 2})
    )
    assert collect_sorted_rows(scores_df, "session_id") == [
        (session_id,) for session_id in sessions
    ]
    assert collect_sorted_rows(
        scores_df.where("score > 0"), "session_id", "kind", "oddest_key", "oddest_trait"
    ) == [
        (1, "network", "client", "odd"),
        (2, "network", "rare.key", "<null>"),
        (3, "network", "client", "<absent>"),
    ]


def test_outlier_scores_are_exact_with_skewed_session_and_low_trait_limit(
    spark, scattered, monkeypatch, tmp_path
):
    monkeypatch.setattr(surprise, "MOST_LISTED_TRAITS", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    session_ids = [*range(-70, 70), -(1 << 63), (1 << 63) - 1]
    records = {(n, "client", "usual" if n % 9 else f"odd{n % 4}") for n in session_ids}
    records |= {(n, "action", str(n % 2)) for n in session_ids if n % 64 not in (0, 63)}
    records |= {(5, "query", str(n)) for n in range(20)}

    expected = dict.fromkeys(session_ids, 0.0)
    for key in ("client", "action", "query"):
        key_rows = [
            (session_id, value)
            for session_id, meta_key, value in records
            if meta_key == key
        ]
        counts, missing_ids = Counter(value for _, value in key_rows), set(
            session_ids
        ) - {session_id for session_id, _ in key_rows}
        entropy = sum(
            count * log2(len(key_rows) / count) for count in counts.values()
        ) / len(key_rows)
        surprisals = [
            (session_id, log2(len(session_ids) / counts[value]) - entropy)
            for session_id, value in key_rows
        ]
        surprisals += [
            (session_id, log2((len(session_ids) + 1) / (len(missing_ids) + 1)))
            for session_id in missing_ids
        ]
        for session_id, bits in surprisals:
            expected[session_id] += bits if bits >= 2 else 0

    data_dir = write_tables(
        tmp_path, {"meta_fields": field_rows(*sorted(records) * 2) * 2}, parts=3
    )
    actual = collect_sorted_rows(
        learning.session_outlier_scores(spark, data_dir), "session_id", "score"
    )
    assert actual == [
        (session_id, pytest.approx(score))
        for session_id, score in sorted(expected.items())
    ]


def test_every_edge_case_session_has_an_outlier_score(spark, odd_dir):
    scores_df = learning.session_outlier_scores(spark, odd_dir).where(
        "score >= 0 AND NOT isnan(score)"
    )
    assert_matches_sql(
        scores_df.select("session_id"),
        "SELECT DISTINCT session_id FROM meta_fields",
        odd_dir,
    )


def test_command_line_templates_preserve_constant_tokens(spark, tmp_path):
    commands = [
        f"--profile name{n} --port {n} --mode {'fast' if n % 2 else 'safe'}"
        for n in range(8)
    ]
    commands += [
        '--open "C:\\My Docs\\a.txt"',
        "--OPEN /home/ann/b.txt",
        "-get http://a.test/1 --out=x",
        "",
        " ",
        None,
    ]
    commands += [
        "-enc " + "QUJD" * 8000 + " /last",
        "-enc " + "WFla" * 9 + " /last",
        'say it "unclosed',
    ]
    commands += [
        f"{verb} unit{n}"
        for n, verb in enumerate(["start"] * 4 + ["stop", "show", "mask"])
    ]
    records = [
        (session_id, "param.dst", command)
        for session_id, command in enumerate(commands)
    ]
    records.append((0, "param.src", commands[2]))
    templates_df = learning.command_line_templates(
        spark, write_tables(tmp_path, {"meta_fields": field_rows(*records) * 2})
    )
    assert collect_sorted_rows(
        templates_df, "template", "session_count", "command_count"
    ) == [
        ("--open <path>", 2, 2),
        ("--profile <*> --port <number> --mode fast", 4, 4),
        ("--profile <*> --port <number> --mode safe", 4, 4),
        ("-enc <payload> /last", 2, 2),
        ("-get <url> --out=<*>", 1, 1),
        ("<*> <*>", 3, 3),
        ('say it "unclosed', 1, 1),
        ("start <*>", 4, 4),
    ]
