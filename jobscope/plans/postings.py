"""Jobs over the ``postings`` table: profiling, cleaning, rankings, skills,
experience, encodings, clustering and approximate summaries.

Every analysis runs on the cleaned postings (rows without nulls, then
whole-row repeats removed); text is never trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import (
    bundles,
    cleaning,
    clustering,
    encoding,
    experience,
    families,
    profiling,
    ranking,
    sketches,
    skills,
    standardize,
)
from jobscope.plans.output import save_table
from jobscope.schema import POSTING_COLUMNS
from jobscope.session import materialized, stored
from jobscope.sources.posting_files import read_posting_export
from jobscope.sources.tables import read_postings, read_postings_as_stored


def _jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean(read_postings(spark, source_dir))


def _jobs_for_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings for jobs that need them twice: for a dictionary and for the rows it is joined to."""
    return materialized(_jobs(spark, source_dir))


# Profiling of raw postings.


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rows of postings, repeats and rows with nulls included."""
    return profiling.row_count(read_postings(spark, source_dir))


def read_csv_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five raw postings, unchanged, each with the total row count: the dataset page."""
    return profiling.preview(read_postings(spark, source_dir), 5)


def schema_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, name, type and nullability of each postings column."""
    return profiling.schema_summary(read_postings_as_stored(spark, source_dir))


def duplicate_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus copies of whole rows, counted before nulls are dropped."""
    return profiling.duplicate_count(read_postings(spark, source_dir))


def clean_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate count beside the number of cleaned rows, from one scan."""
    return profiling.clean_summary(read_postings(spark, source_dir))


def structure_and_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The schema rows, each with the duplicate count and the cleaned row count."""
    return profiling.structure_and_summary(read_postings_as_stored(spark, source_dir))


def null_counts_per_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column over all raw rows."""
    return profiling.null_counts_per_column(read_postings(spark, source_dir))


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each whole row occurring more than once, with its number of copies."""
    return profiling.duplicate_groups(read_postings(spark, source_dir))


# Projection and cleaning.


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title, Company and Location of every posting, renamed to lower case."""
    mapping = {"Title": "title", "Company": "company", "Location": "location"}
    return cleaning.project_columns(read_postings(spark, source_dir), mapping)


def drop_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings without a null in any column; repeats stay."""
    return cleaning.drop_nulls(read_postings(spark, source_dir))


def drop_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of each distinct posting row, nulls equal."""
    return cleaning.drop_duplicates(read_postings(spark, source_dir))


def clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned postings."""
    return _jobs(spark, source_dir)


# Rankings.


def jobs_per_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every company ranked by cleaned postings; written as the table ``jobs_per_company``."""
    return save_table(ranking.jobs_per_company(_jobs(spark, source_dir)), "jobs_per_company", source_dir)


def jobs_per_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every title ranked by cleaned postings; written as the table ``jobs_per_title``."""
    return save_table(ranking.jobs_per_title(_jobs(spark, source_dir)), "jobs_per_title", source_dir)


def jobs_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every location ranked by cleaned postings; written as the table ``jobs_per_location``."""
    return save_table(ranking.jobs_per_location(_jobs(spark, source_dir)), "jobs_per_location", source_dir)


def jobs_per_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career levels ranked by cleaned postings."""
    return ranking.jobs_per_level(_jobs(spark, source_dir))


def jobs_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries ranked by cleaned postings."""
    return ranking.jobs_per_country(_jobs(spark, source_dir))


def sort_by_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract types ordered largest first with a total order."""
    return ranking.contract_types(_jobs(spark, source_dir))


def company_title_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings per (company, title) pair."""
    return ranking.company_title_counts(_jobs(spark, source_dir))


def top_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten commonest titles: the first bar chart."""
    return ranking.top_titles(_jobs(spark, source_dir), 10)


def top_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten commonest locations: the second bar chart."""
    return ranking.top_locations(_jobs(spark, source_dir), 10)


def top_company_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest companies and their shares among those ten: the pie chart."""
    return ranking.top_company_share(_jobs(spark, source_dir), 10)


def location_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each location's share of all cleaned postings."""
    return ranking.location_share(_jobs(spark, source_dir))


# Skills.


def split_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings with their list of skill tokens."""
    return skills.split_skills(_jobs(spark, source_dir))


def explode_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per skill token occurrence."""
    return skills.explode_skills(_jobs(spark, source_dir))


def skill_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every skill token ranked by occurrences; written as the table ``skill_counts``."""
    return save_table(skills.skill_counts(_jobs(spark, source_dir)), "skill_counts", source_dir)


def skill_counts_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill tokens trimmed and lower-cased before counting; empty ones dropped."""
    return skills.skill_counts(_jobs(spark, source_dir), normalize=True)


def skills_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill token counts within each location."""
    return skills.skills_per_group(_jobs(spark, source_dir), "Location")


def skills_per_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill token counts within each career level."""
    return skills.skills_per_group(_jobs(spark, source_dir), "Level")


def top_skills_per_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five commonest skill tokens of each company."""
    return skills.top_skills_per_group(_jobs(spark, source_dir), "Company", 5)


def skill_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings asking for each pair of different skill tokens together."""
    return skills.skill_pair_counts(_jobs(spark, source_dir))


def skills_by_experience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill token counts per minimum-years bracket of the cleaned postings."""
    return skills.skills_by_experience(_jobs(spark, source_dir))


def report_from_csv_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Companies, titles, locations and skills ranked in one table, straight from a folder of CSV export files."""
    return ranking.posting_report(cleaning.clean(read_posting_export(spark, export_dir)))


# Experience.


def years_exp_min(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings with minimum years; written as the table ``years_exp_min``."""
    return save_table(experience.with_years_exp_min(_jobs(spark, source_dir)), "years_exp_min", source_dir)


def years_exp_min_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings with minimum and maximum years; written as ``years_exp_min_max``."""
    return save_table(experience.with_years_exp_min_max(_jobs(spark, source_dir)), "years_exp_min_max", source_dir)


def years_exp_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings per parsed minimum-years value, failures as one group."""
    return experience.years_exp_distribution(_jobs(spark, source_dir))


def years_exp_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per career level: postings, parsed values, and their min, max and mean."""
    return experience.years_exp_by_level(_jobs(spark, source_dir))


def years_exp_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Experience texts that do not convert, with how often each occurs."""
    return experience.years_exp_parse_failures(_jobs(spark, source_dir))


# Encodings.


def label_dictionaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The title, company and experience label dictionaries as rows."""
    return encoding.label_dictionaries(_jobs(spark, source_dir))


def years_exp_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings with the experience label index; written as ``years_exp_index``."""
    return save_table(encoding.years_exp_index(_jobs_for_reuse(spark, source_dir)), "years_exp_index", source_dir)


def years_exp_one_hot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings with the experience label index and its one-hot list."""
    return encoding.years_exp_one_hot(_jobs_for_reuse(spark, source_dir))


def title_company_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings with the title and company label indices."""
    return encoding.title_company_index(_jobs_for_reuse(spark, source_dir))


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings with the title index packed into a one-element feature list."""
    return encoding.title_features(_jobs_for_reuse(spark, source_dir)).select(*POSTING_COLUMNS, "index1", "features")


# Clustering.


def kmeans_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """MLlib k-means (k=2, seed 1) on the title index."""
    return clustering.mllib_kmeans(clustering.histogram(_jobs(spark, source_dir), "Title"), k=2, seed=1)


def kmeans_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """MLlib k-means (k=2, seed 1) on the company index."""
    return clustering.mllib_kmeans(clustering.histogram(_jobs(spark, source_dir), "Company"), k=2, seed=1)


def _best_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    return clustering.best_splits(_jobs(spark, source_dir))


def kmeans_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of the best two-group split of the title and the company index."""
    return _best_splits(spark, source_dir).where(F.col("cluster") == 0).select("feature", "wssse")


def kmeans_centers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centres and sizes of the best two-group split of each index."""
    return _best_splits(spark, source_dir).select("feature", "cluster", "center", "size")


def title_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct title with its index, postings, and cluster and centre of the best split."""
    return clustering.title_clusters(_jobs(spark, source_dir))


def kmeans_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost, formatted cost and centres of the best split per feature."""
    return clustering.kmeans_report(_jobs(spark, source_dir))


# Approximate summaries.


def approx_distinct_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct titles of the cleaned postings."""
    return sketches.approx_distinct_titles(read_postings(spark, source_dir))


def approx_distinct_companies_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct companies per location."""
    return sketches.approx_distinct_companies_per_location(read_postings(spark, source_dir))


def approx_top_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill tokens above half a percent of all occurrences, with estimated counts."""
    return sketches.approx_top_skills(_jobs(spark, source_dir))


def approx_years_exp_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of the minimum years."""
    return sketches.approx_years_exp_quantiles(_jobs(spark, source_dir))


# Data quality.


def company_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company names that differ only in case or surrounding spaces, with postings per spelling."""
    return ranking.company_name_variants(_jobs(spark, source_dir))


# Wording: spellings, bundles of skills and families of titles.


def standardize_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned postings with spelling variants in one common form, so that rankings don't split them."""
    return standardize.standardize(stored(_jobs(spark, source_dir), "cleaned-postings"))


def skill_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of skills, of any size, that at least one percent of the cleaned postings ask for together."""
    return bundles.skill_bundles(_jobs(spark, source_dir))


def title_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every job title with the family of similarly worded titles that it belongs to."""
    return families.title_families(_jobs(spark, source_dir))
