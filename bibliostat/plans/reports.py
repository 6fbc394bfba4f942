"""Ready-to-run reports over a folder of tables.

Each function takes a session and the folder holding ``responses.parquet``
(and, where needed, ``works_store.parquet`` / ``response_files.parquet``) and
returns a lazy DataFrame. They wire a source to an operator; the operators
themselves take DataFrames and can be reused on any works table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, citations, coauthors, history, linking, people, quality, references, reviewers, works
from ..sources.tables import read_records, read_responses, read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir)


# Works


def works_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The works records: every response flattened into the nine store columns."""
    return _records(spark, tables_dir)


def works_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.dedup_works(_records(spark, tables_dir))


def works_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.works_per_month(_records(spark, tables_dir))


def work_created_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.created_month(_records(spark, tables_dir))


def works_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.works_per_group(_records(spark, tables_dir))


def group_work_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.group_work_pairs(_records(spark, tables_dir))


def works_per_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.works_per_prefix(_records(spark, tables_dir))


def works_per_group_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.works_per_group_month(_records(spark, tables_dir))


def monthly_cumulative_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.monthly_cumulative_works(_records(spark, tables_dir))


def group_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.group_month_change(_records(spark, tables_dir))


def top_groups_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.top_groups_per_month(_records(spark, tables_dir), k=3)


def authors_per_work_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.authors_per_work_histogram(_records(spark, tables_dir))


def reference_doi_share_per_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.reference_doi_share_per_prefix(_records(spark, tables_dir))


def institution_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.institution_works(_records(spark, tables_dir))


def link_content_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.link_content_types(_records(spark, tables_dir))


# People


def author_name_personal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.author_name_keys(_records(spark, tables_dir), fallback=False)


def author_name_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.author_name_keys(_records(spark, tables_dir), fallback=True)


def work_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.work_authors(_records(spark, tables_dir))


def areas_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.areas_per_person(_records(spark, tables_dir))


def first_author_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.first_author_works(_records(spark, tables_dir))


def person_active_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.person_active_years(_records(spark, tables_dir))


def new_authors_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.new_authors_per_month(_records(spark, tables_dir))


def top_persons_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.top_persons_per_group(_records(spark, tables_dir), k=10)


def group_overlap_by_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.group_overlap_by_people(_records(spark, tables_dir))


def orcid_coverage_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.orcid_coverage_per_group(_records(spark, tables_dir))


def consortium_authorships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.consortium_authorships(_records(spark, tables_dir))


# References


def author_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return references.author_references(_records(spark, tables_dir))


def references_per_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    return references.references_per_person(_records(spark, tables_dir))


def top_referencing_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    return references.top_referencing_person(references_per_person(spark, tables_dir))


def reference_percentile(spark: SparkSession, tables_dir: str, p: float = 0.5) -> DataFrame:
    return references.reference_percentile(references_per_person(spark, tables_dir), p)


def reference_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return references.reference_quartiles(references_per_person(spark, tables_dir))


def references_per_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    return references.references_per_work(_records(spark, tables_dir))


# Citations


def citations_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.citations_received(_records(spark, tables_dir))


def citations_received_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.citations_received_normalized(_records(spark, tables_dir))


def most_cited_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.most_cited_topk(_records(spark, tables_dir), k=100)


def in_corpus_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.in_corpus_citations(_records(spark, tables_dir))


def self_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.self_citations(_records(spark, tables_dir))


def group_citation_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.group_citation_flows(_records(spark, tables_dir))


def cocitation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.cocitation_pairs(_records(spark, tables_dir), min_count=2)


def bibliographic_coupling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.bibliographic_coupling(_records(spark, tables_dir), min_shared=5)


def author_h_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.author_h_index(_records(spark, tables_dir))


def citation_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.citation_pagerank(_records(spark, tables_dir), damping=0.85)


# Co-authorship


def coauthor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthors.coauthor_pairs(_records(spark, tables_dir))


def coauthor_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthors.coauthor_degree(_records(spark, tables_dir))


def coauthor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthors.coauthor_components(_records(spark, tables_dir))


# Data quality


def doi_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.doi_case_conflicts(_records(spark, tables_dir))


def group_title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.group_title_variants(_records(spark, tables_dir))


def person_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.person_name_variants(_records(spark, tables_dir))


def cited_doi_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cited_doi_variants(_records(spark, tables_dir))


def orcid_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orcid_name_conflicts(_records(spark, tables_dir))


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.date_parse_failures(_records(spark, tables_dir))


def duplicate_doi_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_doi_records(read_responses(spark, tables_dir))


def response_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.response_status_counts(read_responses(spark, tables_dir))


def fetch_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fetch_lag_quantiles(read_records(spark, tables_dir, keep=("fetched_at",)))


def late_or_early_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_or_early_fetches(read_records(spark, tables_dir, keep=("file_name", "fetched_at")))


def store_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.store_column_profile(_records(spark, tables_dir))


# Approximate reports and text extraction


def approx_distinct_cited_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_cited_per_group(_records(spark, tables_dir))


def approx_people_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_people_per_month(_records(spark, tables_dir))


def approx_references_per_work_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_references_per_work_quantiles(_records(spark, tables_dir))


def approx_top_cited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_cited(_records(spark, tables_dir), share=0.001)


def extract_dois_from_unstructured(spark: SparkSession, tables_dir: str) -> DataFrame:
    return references.extract_dois_from_unstructured(_records(spark, tables_dir))


def works_per_group_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return works.works_per_group_normalized(_records(spark, tables_dir))


# Impact and people to ask


def field_normalized_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.field_normalized_citations(_records(spark, tables_dir))


def disruption_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.disruption_index(_records(spark, tables_dir))


def author_h_index_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citations.author_h_index_resolved(_records(spark, tables_dir))


def reviewer_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five people for each work who know its literature but not its authors."""
    return reviewers.suggest_reviewers(_records(spark, tables_dir))


# The corpus through time


def work_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.work_versions(read_responses(spark, tables_dir))


def citation_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.citation_counts_in_time(read_records(spark, tables_dir, keep=("fetched_at",)))


# Reference lists


def reference_list_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DOIs for the handed-in references (``reference_lists.parquet``) that lack one."""
    return linking.link_references(read_table(spark, tables_dir, "reference_lists"))
