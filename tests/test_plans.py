"""Physical plans: filters reach the scan, no Python UDFs, top-k without a global sort."""

import re

from jobscope.operators import cleaning, encoding, ranking
from jobscope.plans import postings
from jobscope.sources.tables import read_postings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(cleaning.clean(read_postings(spark, f"{data_dir}/sf0.001")))
    assert "PushedFilters: [IsNotNull(Title), IsNotNull(Company)" in plan


def test_top_k_is_a_distributed_top_k(spark, data_dir):
    plan = _plan(ranking.top_titles(cleaning.clean(read_postings(spark, f"{data_dir}/sf0.001"))))
    assert "TakeOrderedAndProject" in plan


def test_cleaning_aggregates_before_the_shuffle(spark, data_dir):
    plan = _plan(cleaning.clean(read_postings(spark, f"{data_dir}/sf0.001")))
    assert plan.count("HashAggregate") >= 2


def test_no_python_in_the_plans(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    for job in (postings.skill_pair_counts, postings.years_exp_min_max, postings.top_skills_per_company, postings.approx_top_skills):
        plan = _plan(job(spark, source))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_projection_prunes_columns(spark, data_dir):
    plan = _plan(postings.project_columns(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<Title:string,Company:string,Location:string>" in plan


def test_one_hot_does_not_shuffle_the_postings(spark, data_dir):
    jobs = read_postings(spark, f"{data_dir}/sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # No table counts as small by its size, as with a large input.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(encoding.years_exp_one_hot(jobs))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(YearsExp" not in plan


def test_skill_pairs_are_shuffled_as_plain_text(spark, data_dir):
    plan = _plan(postings.skill_pair_counts(spark, f"{data_dir}/sf0.001"))
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\), ENSURE", plan)
    # From the result down: pairs, skill texts, and whole postings for cleaning.
    assert [len(k.split(", ")) for k in keys] == [1, 1, 8]
    assert "tokens" not in " ".join(keys)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    source = f"{data_dir}/odd"
    jobs = (
        postings.jobs_per_title,
        postings.label_dictionaries,
        postings.kmeans_report,
        postings.skill_pair_counts,
        postings.top_skills_per_company,
    )
    baseline = {job.__name__: sorted(job(spark, source).collect()) for job in jobs}
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for partitions, adaptive in (("3", "false"), ("29", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            for job in jobs:
                assert sorted(job(spark, source).collect()) == baseline[job.__name__], (job.__name__, partitions)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
