"""Tests for reports on small inputs, with expected results computed by hand or in plain Python rather than SQL."""

import math
import random
from datetime import date

import pytest

from deskwatch.plans import drift, evaluation, outcomes, profiling
from deskwatch.schema import HOURS_COLUMN
from deskwatch.streaming import backfill
from tests import plain
from tests.builders import (
    ESCALATED_FIELDS,
    make_upload_records,
    make_model_tables,
    make_ticket,
    write_tables,
)
from tests.comparison import DISTANCE_TOLERANCE, assert_same_rows


@pytest.fixture
def report(spark, tmp_path):
    """Return a job runner that collects the rows starting with ``prefix``. Input tables persist between calls."""

    def run_job(job, *prefix, session=spark, **tables):
        return [
            row
            for row in job(session, write_tables(tmp_path, **tables)).collect()
            if row[: len(prefix)] == prefix
        ]

    return run_job


def make_tickets_with_values(column, values, **common_fields):
    return [
        make_ticket(i, **{column: value}, **common_fields)
        for i, value in enumerate(values)
    ]


def test_profile_counts_nan_as_null_and_breaks_ties_by_code_point(report):
    regions = ["b", "b", "NA", "NA", "", None]
    hours = [1.0, 1.0, 2.0, math.nan, None, None]
    tickets = [
        make_ticket(region=region, platform=None, **{HOURS_COLUMN: value})
        for region, value in zip(regions, hours)
    ]
    profiles = {
        row[0]: row[1:] for row in report(profiling.profile_tickets, tickets=tickets)
    }
    assert profiles["region"] == (20, "text", 6, 1, 100 / 6, False, 3, "NA", 2)
    assert profiles[HOURS_COLUMN] == (14, "numeric", 6, 3, 50, False, 2, None, None)
    assert profiles["platform"] == (19, "text", 6, 6, 100, True, 0, None, None)


def test_column_is_categorical_only_below_200_distinct_values(report):
    tickets = [make_ticket(i, customer_id=f"C{max(i, 1):03d}") for i in range(200)]
    actual = report(profiling.value_shares, tickets=tickets)
    customer_shares = sorted(row[1:] for row in actual if row[0] == "customer_id")
    assert customer_shares == [
        ("C001", 2, 1.0, 1),
        *((f"C{rank:03d}", 1, 0.5, rank) for rank in range(2, 200)),
    ]
    assert "ticket_id" not in {row[0] for row in actual}


def test_summary_box_plot_and_histogram_for_skewed_column(report):
    tickets = make_tickets_with_values(
        HOURS_COLUMN, [0.0, 1.0, 1.0, 2.0, 4.0, 40.0, None, math.inf], reopened=None
    )
    # With a mean of 8, the squared deviations sum to 1238 and the cubed deviations sum to 31290.
    skewness = (31290 / 6) / (1238 / 6) ** 1.5 * math.sqrt(30) / 4
    assert_same_rows(
        report(profiling.numeric_summary, tickets=tickets),
        [
            (
                HOURS_COLUMN,
                6,
                8.0,
                math.sqrt(1238 / 5),
                0.0,
                1.0,
                1.5,
                3.5,
                40.0,
                skewness,
            ),
            ("csat_score", 8, 4.0, 0.0, 4.0, 4.0, 4.0, 4.0, 4.0, 0.0),
            ("has_attachment", 8, *[0.0] * 8),
            ("reopened", 0, *[None] * 8),
        ],
    )
    assert report(profiling.box_plots, HOURS_COLUMN) == [
        (HOURS_COLUMN, 1, 1.5, 3.5, 0, 4, 0, 1)
    ]
    bins = report(profiling.histograms)
    assert len(bins) == 120 and sorted(
        row for row in bins if row.row_count and row[0] != "has_attachment"
    ) == [
        ("csat_score", 20, 4, 4.025, 8),
        *(
            (HOURS_COLUMN, i, i, i + 1, count)
            for i, count in ((0, 1), (1, 2), (2, 1), (4, 1), (39, 1))
        ),
    ]


def test_text_counts_as_long_only_above_128_words(report):
    texts = [" ", "a\N{NO-BREAK SPACE}b", "w " * 128, "w " * 130]
    tickets = make_tickets_with_values(
        "initial_message", texts, agent_first_reply=None, resolution_summary=""
    )
    expected = (
        4,
        1,
        1,
        65.0,
        math.sqrt(2 * (65**2 + 63**2) / 3),
        0,
        1.5,
        65.0,
        128.5,
        130,
    )
    assert_same_rows(report(profiling.word_count_summary, tickets=tickets), [expected])


@pytest.mark.parametrize(
    "current, expected",
    [
        # Half of the current sample is an unseen value; the other half is a value with 25% frequency in the reference.
        (
            [4.0, 5.0],
            (
                "jensenshannon",
                math.sqrt(
                    (5 * math.log(2) + math.log(2 / 3) + 2 * math.log(4 / 3)) / 8
                ),
                True,
            ),
        ),
        # The distributions don't overlap, so the unnormalized distance is the difference in means, 5.5 - 2.5.
        ([5.0, 6.0], ("wasserstein", 3 / math.sqrt(1.25), True)),
        ([None, math.nan], ("jensenshannon", None, False)),
    ],
)
def test_drift_selects_metric_by_cardinality_and_handles_empty_sample(
    report, current, expected
):
    actual = report(
        drift.drift_report,
        HOURS_COLUMN,
        tickets=make_tickets_with_values(
            HOURS_COLUMN, [1.0, 2.0, 3.0, 4.0] * 2 + current
        ),
    )
    assert_same_rows(
        actual,
        [(HOURS_COLUMN, 8, sum(map(plain.is_number, current)), *expected, False)],
        DISTANCE_TOLERANCE,
    )


def test_categorical_drift_is_maximal_for_disjoint_values(report):
    actual = report(
        drift.drift_categories,
        "region",
        tickets=make_tickets_with_values("region", ["EU", "EU", "EU", None, "eu"]),
    )
    assert_same_rows(actual, [("region", 3, 1, math.sqrt(math.log(2)), True, 1)])


def test_monthly_drift_across_many_partitions(spark, report):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "23")
    rng = random.Random(1)
    # Vary the mean and spread by month so that many partitions have no values for some months.
    monthly_values = [
        [round(rng.gauss(*params), 1) for _ in range(40)]
        for params in ((5, 3), (30, 1), (5, 20), (-40, 1))
    ]
    tickets = [
        make_ticket(created_at=f"2024-0{month}-15 08:00:00", **{HOURS_COLUMN: value})
        for month, values in enumerate(monthly_values, 1)
        for value in values
    ]
    expected = [
        (
            date(2024, i + 1, 1),
            HOURS_COLUMN,
            40 * i,
            40,
            *plain.compute_drift(sum(monthly_values[:i], []), monthly_values[i]),
        )
        for i in (1, 2, 3)
    ]
    actual = report(drift.drift_by_month, session=session, tickets=tickets)
    assert_same_rows(
        [row for row in actual if row[1] == HOURS_COLUMN], expected, DISTANCE_TOLERANCE
    )


def test_outcome_reports_match_hand_computed_values(report):
    tickets = [
        make_ticket(1, **ESCALATED_FIELDS, region="EU", **{HOURS_COLUMN: 10.0}),
        make_ticket(
            1,
            customer_sentiment="negative",
            region="EU",
            reopened=1,
            **{HOURS_COLUMN: 3.0},
        ),
        make_ticket(
            2,
            **ESCALATED_FIELDS | {"csat_score": None},
            region="",
            **{HOURS_COLUMN: None},
        ),
        make_ticket(3, customer_id=None, region="NA", **{HOURS_COLUMN: 2.0}),
    ]
    assert sorted(report(outcomes.escalation_by_group, "region", tickets=tickets)) == [
        ("region", "", 1, 0, 0, 2),
        ("region", "EU", 2, 1, 0.5, 1),
        ("region", "NA", 1, 0, 0, 3),
    ]
    assert report(outcomes.escalation_by_customer) == [("C1", 3, 1, 2, 1 / 3, 6.5)]
    assert sorted(report(outcomes.label_balance)) == [
        (0, 3, 75, 4 / 6, 1),
        (1, 1, 25, 2, 3),
    ]
    assert sorted(report(outcomes.label_rule_comparison)) == [
        ("all", 1, 25, 1, 1),
        ("any", 3, 75, 1, 1 / 3),
        ("csat", 1, 25, 1, 1),
        ("reopened", 1, 25, 0, 0),
        ("sentiment", 3, 75, 1, 1 / 3),
        ("status", 2, 50, 1, 0.5),
    ]
    hours_correlations = {
        row[1]: row[2:] for row in report(outcomes.correlation_matrix, HOURS_COLUMN)
    }
    # Hours deviate by 5, -2 and -3 from their mean, and the label by 2/3, -1/3 and -1/3.
    assert hours_correlations["escalated"] == pytest.approx(
        (3, 5 / math.sqrt(38 * 2 / 3))
    )
    assert hours_correlations[HOURS_COLUMN] == pytest.approx(
        (3, 1)
    ) and hours_correlations["has_attachment"] == (3, None)


def test_top_correlations_breaks_ties_by_feature_order(report):
    tickets = [
        make_ticket(0, ticket_id=f"T{i}", **(ESCALATED_FIELDS if i < 2 else {}))
        for i in range(4)
    ]
    embedding_prefixes = [[1, 0, 1], [0, 0, 1], [0, 1, 0], [0, 1, 0]]
    vectors = [
        {"ticket_id": f"T{i}", "embedding": prefix + [0] * 29}
        for i, prefix in enumerate(embedding_prefixes)
    ]
    actual = report(
        outcomes.top_correlations,
        tickets=tickets,
        ticket_vectors=vectors,
        **make_model_tables(),
    )
    assert_same_rows(
        actual, [("vec_1", 1, -1.0), ("vec_2", 2, 1.0), ("vec_0", 3, 1 / math.sqrt(3))]
    )


def test_evaluation_reports_with_scores_tied_at_decision_threshold(report):
    tickets = [make_ticket(ticket_id=ticket_id) for ticket_id in "abcde"] + [
        make_ticket(ticket_id=ticket_id, **ESCALATED_FIELDS) for ticket_id in "ade"
    ]
    ticket_scores = {
        "a": 1.0,
        "b": 0.75,
        "c": 0.5,
        "d": 0.5,
        "e": 0.0,
        "unknown": 0.9,
    }.items()
    scores = [
        {"ticket_id": ticket_id, "trial": "t", "model": "m", "score": score}
        for ticket_id, score in (*ticket_scores, ("a", 1.5))
    ]

    def assert_job_output(job, *expected):
        assert_same_rows(
            [row[2:] for row in report(job, tickets=tickets, model_scores=scores)],
            expected,
        )

    assert_job_output(
        evaluation.confusion_matrix, (1, 1, 1), (0, 1, 1), (0, 0, 1), (1, 0, 2)
    )
    assert_job_output(
        evaluation.model_comparison, (5, 0.4, 0.5, 0.3333, 0.4, round(2.5 / 6, 4), 1)
    )
    assert_job_output(
        evaluation.classification_report,
        ("Not Escalated", 1 / 3, 0.5, 0.4, 2),
        ("Escalated", 0.5, 1 / 3, 0.4, 3),
        ("macro avg", 5 / 12, 5 / 12, 0.4, 5),
        ("weighted avg", 13 / 30, 0.4, 0.4, 5),
    )
    assert_job_output(
        evaluation.roc_curve,
        *(
            (1.0, 1, 0, 1 / 3, 0.0),
            (0.75, 1, 1, 1 / 3, 0.5),
            (0.5, 2, 2, 2 / 3, 1.0),
            (0.0, 3, 2, 1.0, 1.0),
        ),
    )
    assert_job_output(
        evaluation.log_loss, (5, -math.log(0.25 * 0.5 * 0.5 * 1e-15) / 5, 0.55, 0.6)
    )
    assert_job_output(evaluation.threshold_for_recall, (0.0, 5, 3, 1.0, 0.6, 1.0))
    top_n_stats = [(1, 1, 1.0), (2, 1, 0.75), (3, 1, 0.5), (4, 2, 0.5), (5, 3, 0.0)]
    assert_job_output(
        evaluation.capture_by_decile,
        *(
            (2 * n - offset, n, hits, hits / 3, hits / n, min_score)
            for n, hits, min_score in top_n_stats
            for offset in (0, 1)
        ),
    )
    assert_job_output(
        evaluation.risk_level_outcomes,
        ("Critical", 1, 1, 0.2, 1.0, 1.0),
        ("High", 1, 0, 0.2, 0.0, 0.75),
        ("Medium", 2, 1, 0.4, 0.5, 0.5),
        ("Low", 1, 1, 0.2, 1.0, 0.0),
    )


def test_recall_of_exactly_80_percent_meets_target(report):
    tickets = [make_ticket(i, **ESCALATED_FIELDS) for i in range(5)]
    scores = [
        {"ticket_id": f"T0000{i}", "trial": "t", "model": "m", "score": i / 4}
        for i in range(5)
    ]
    actual = report(
        evaluation.threshold_for_recall, tickets=tickets, model_scores=scores
    )
    assert actual == [("t", "m", 0.25, 4, 4, 0.8, 1, 0.8)]


def test_streams_report_escalation_rates_and_upload_stats(report):
    tickets = [
        make_ticket(created_at="9999-12-31 23:59:59"),
        make_ticket(1, **ESCALATED_FIELDS),
        make_ticket(2),
        make_ticket(created_at=""),
    ]
    assert sorted(
        report(
            backfill.escalation_rate_stream,
            tickets=[*tickets, make_ticket(3, product_area=None)],
        )
    ) == [
        (date(2024, 1, 1), "Unknown", 1, 0, 0),
        (date(2024, 1, 1), "billing", 2, 1, 0.5),
        (date(9999, 12, 31), "billing", 1, 0, 0),
    ]
    records = make_upload_records(
        "a.csv", [make_ticket(1), make_ticket(1), make_ticket(2), "short"]
    ) + make_upload_records("b.csv", [make_ticket()], ["status"])
    upload_stats = report(backfill.upload_file_stream, upload_records=records)
    assert sorted(upload_stats) == [("a.csv", True, 3, 1, 2), ("b.csv", False, 0, 1, 0)]
