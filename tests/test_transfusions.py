"""Test the audit on synthetic patients and check its estimates and samples against exact results."""

import math
from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql.functions import avg, col

from tallyward.transfusions import queries
from tallyward.transfusions.audit import audit_by_keys, hospital_audit
from tallyward.transfusions.findings import FLAGS, RECORD_SCHEMA, build_findings
from tallyward.transfusions.rules import AuditRules, ProductClass
from tallyward.transfusions.sampling import sample_findings_for_review
from tests.brute_force import edit_distance, write_workbook_tables
from tests.support import assert_same_rows, collect_tuples, run_statement

EXAMPLE_RECORDS = [
    ("A", "1", "Eritrosit", "03.02.2021 08:00 HGB = 10.5"),
    ("A", "1", "Eritrosit", "02.02.2021 10:00 HGB = 10,5"),
    ("A", "2", "Eritrosit", None),
    ("A", "2", "Trombosit", "2.2.2021 9:59 PLT = 150"),
    ("A", "3", "Plazma", "INR bekleniyor"),
    ("A", "4", "Tam Kan", "aPTT = 30"),
    ("B", "1", "PLT Plazma", "01.02.2021 10:00 INR = 1.2"),
    ("B", None, "Plazma", "05.02.2021 10:00 INR = 1.5"),
]


def records(spark, rows):
    issued = "03.02.2021 10:00"
    received = datetime(2021, 2, 4)
    full_rows = [
        (*unit, issued, history, None, None, received) for *unit, history in rows
    ]
    return spark.createDataFrame(full_rows, RECORD_SCHEMA)


def test_hospital_audit_returns_expected_counts(spark):
    hospitals = spark.createDataFrame([("A",), ("C",)], "hospital string")
    assert_same_rows(
        hospital_audit(records(spark, EXAMPLE_RECORDS), hospitals),
        [
            ("A", *(1, 1, 0, 3), *(1, 0, 1, 1), *(0, 0, 0, 1), *(2, 1, 1, 5), 4),
            ("B", *(0, 0, 0, 0), *(0, 1, 0, 1), *(1, 0, 1, 2), *(1, 1, 1, 3), 1),
            ("C", *[0] * 17),
        ],
    )


def test_product_classes_thresholds_and_max_age_are_configurable(spark):
    blood = ProductClass("blood", ("Erit", "Tam Kan"), "HGB", off_below=5, off_above=8)
    summary = audit_by_keys(
        records(spark, EXAMPLE_RECORDS), ["hospital"], AuditRules((blood,), 1.5)
    )
    assert summary.columns[1] == "blood_off_indication"
    assert_same_rows(summary, [("A", *(2, 2, 2, 4) * 2, 4), ("B", *[0] * 8, 1)])


def test_combined_audit_is_union_of_table_and_workbook_audits(
    spark, data_dir, tmp_path
):
    channels = {
        "table": data_dir,
        "workbook": write_workbook_tables(data_dir, tmp_path),
    }
    expected = [
        (channel, *row.values())
        for channel, folder in channels.items()
        for row in run_statement("transfusion_audit", folder)
        if row["patients"] or row["all_total"]
    ]
    assert_same_rows(queries.audit_all_hospitals(spark, data_dir), expected)


def test_ward_adjusted_rates_match_row_by_row_fit(spark, data_dir):
    rows = [
        (row["hospital"], (row["ward"], row["product_class"]), row["off_indication"])
        for row in run_statement("transfusion_findings", data_dir)
        if row["lab_value"] is not None
    ]
    flagged = Counter(
        key for *keys, off_indication in rows if off_indication for key in keys
    )
    factors = {hospital: 1.0 for hospital, _, _ in rows}
    for _ in range(10):
        exposure, expected = defaultdict(float), defaultdict(float)
        for hospital, stratum, _ in rows:
            exposure[stratum] += factors[hospital]
        for hospital, stratum, _ in rows:
            expected[hospital] += (
                flagged[stratum] / exposure[stratum] if exposure[stratum] else 0
            )
        factors = {
            name: flagged[name] / count if count else 0.0
            for name, count in expected.items()
        }
    totals = Counter(hospital for hospital, _, _ in rows)
    assert_same_rows(
        queries.ward_adjusted_hospital_rates(spark, data_dir),
        [
            (name, totals[name], flagged[name], expected[name], factors[name])
            for name in totals
        ],
    )


def test_approx_lab_quantiles_are_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for row in run_statement("transfusion_findings", data_dir):
        if row["lab_value"] is not None:
            values[row["hospital"], row["product_class"]].append(row["lab_value"])
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_lab_quantiles(spark, data_dir))
    }
    assert set(actual) == set(values)
    for group, (count, *quantiles) in actual.items():
        assert count == len(values[group])
        for prob, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = math.floor((prob - 0.01) * count)
            max_rank = math.ceil((prob + 0.01) * count)
            assert value in sorted(values[group])[max(min_rank - 1, 0) : max_rank]


def test_product_name_suggestions_match_brute_force(spark, data_dir):
    def normalize_case(name):
        return name.translate(str.maketrans("İIı", "iii")).lower()

    products = run_statement("product_class_coverage", data_dir)
    known = [(row["product"], row["records"]) for row in products if row["classes"]]
    expected = []
    for row in products:
        if row["product"] is not None and not row["classes"]:
            name = normalize_case(row["product"])
            distance, _, best = min(
                (edit_distance(name, normalize_case(k)), -n, k) for k, n in known
            )
            suggestion = (best, distance) if distance <= 2 else (None, None)
            expected.append((row["product"], row["records"], *suggestion))
    assert_same_rows(queries.suggest_product_names(spark, data_dir), expected)


def test_review_sample_draws_flagged_findings_without_replacement(spark, data_dir):
    columns = ["patient_id", "unit_no", "issued_at", *FLAGS]
    candidates = defaultdict(Counter)
    sampled = defaultdict(list)
    for row in run_statement("transfusion_findings", data_dir):
        if any(row[flag] for flag in FLAGS):
            candidates[row["hospital"], row["product_class"]][
                tuple(map(row.get, columns))
            ] += 1
    for row in collect_tuples(queries.audit_review_sample(spark, data_dir)):
        sampled[row[:2]].append(row[2:])
    assert set(sampled) == set(candidates)
    for group, rows in sampled.items():
        count = candidates[group].total()
        sample_size = min(count, 20)
        expected_metadata = [
            (n + 1, count, count / sample_size) for n in range(sample_size)
        ]
        assert sorted(row[:3] for row in rows) == expected_metadata
        assert Counter(row[3:] for row in rows) <= candidates[group]


def test_review_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    findings = queries.transfusion_findings(spark, odd_dir)
    sample = Counter(collect_tuples(sample_findings_for_review(findings, 5, seed=1)))
    assert (
        Counter(
            collect_tuples(
                sample_findings_for_review(findings.repartition(7, "ward"), 5, seed=1)
            )
        )
        == sample
    )
    assert (
        Counter(collect_tuples(sample_findings_for_review(findings, 5, seed=2)))
        != sample
    )


def test_review_sample_is_uniform_with_duplicate_rows(spark):
    patients = ["repeated"] * 30 + [str(number) for number in range(70)]
    rows = [
        (str(hospital), patient, "Plazma", None)
        for hospital in range(200)
        for patient in patients
    ]
    sample = sample_findings_for_review(build_findings(records(spark, rows)), 10)
    duplicate_fraction = sample.agg(
        avg((col("patient_id") == "repeated").cast("int"))
    ).first()[0]
    assert abs(duplicate_fraction - 0.3) < 0.03
