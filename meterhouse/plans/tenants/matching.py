"""Fuzzy matching on master data to find misspelt sectors and duplicate company registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.amounts import total
from meterhouse.functions.text import normalize_alphanumeric
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import Lookup, expand_links_to_pairs
from meterhouse.operators.near_texts import with_nearest_word, find_single_edit_pairs
from meterhouse.operators.staging import run_concurrently, stage
from meterhouse.plans.star.build import build_star_from_landing
from meterhouse.plans.star.dimensions import build_tenants_from_landing
from meterhouse.rules import UNKNOWN_TENANT
from meterhouse.sources.landing import read_landing


def suggest_sectors(
    dim_tenant: DataFrame, approved_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """List unapproved sector spellings, suggesting the nearest approved one within `max_edits`."""
    spellings_df = dim_tenant.groupBy("sektor_industri").agg(
        F.count("*").alias("tenants")
    )
    unapproved_df = spellings_df.join(approved_df, "sektor_industri", "anti")
    suggestion = F.when(F.col("distance") <= max_edits, F.col("word")).alias(
        "suggestion"
    )
    nearest_df = with_nearest_word(unapproved_df, "sektor_industri", approved_df)
    return nearest_df.select("sektor_industri", "tenants", "distance", suggestion)


def _index_names(dim_tenant: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct names (`id`, `text`) and the named tenants with their name's `id`.

    A name's id is its smallest tenant id. All matching is done on distinct normalized names.
    """
    named_df = stage(
        dim_tenant.filter(F.col("nama_perusahaan") != UNKNOWN_TENANT).select(
            "id_tenant",
            normalize_alphanumeric("nama_perusahaan").alias("text"),
            F.struct("sektor_industri", "asal_negara").alias("profile"),
        )
    ).filter("text <> ''")
    names_df = stage(named_df.groupBy("text").agg(F.min("id_tenant").alias("id")))
    return names_df, Lookup(names_df, "text").join(
        named_df, "inner", spread_by="id_tenant"
    ).drop("text")


def find_similar_names(dim_tenant: DataFrame) -> DataFrame:
    """Return pairs of tenants whose normalized names are within an edit distance of one.

    The output is quadratic in the number of tenants sharing a name; `assign_company_ids`
    represents the same matches with one row per tenant.
    """
    names_df, tenants_df = _index_names(dim_tenant)
    tenants_df = stage(
        tenants_df.select("id", F.struct("id_tenant", "profile").alias("tenant"))
    )
    self_links_df = (
        tenants_df.filter("id <> tenant.id_tenant")
        .selectExpr("id AS a", "id AS b")
        .distinct()
    )
    pairs_df = expand_links_to_pairs(
        tenants_df, stage(find_single_edit_pairs(names_df).union(self_links_df))
    )
    return pairs_df.filter("a <> b OR one.id_tenant < other.id_tenant").select(
        F.least("one.id_tenant", "other.id_tenant").alias("tenant_a"),
        F.greatest("one.id_tenant", "other.id_tenant").alias("tenant_b"),
        (F.col("a") != F.col("b")).cast("int").alias("distance"),
        (F.col("one.profile") == F.col("other.profile")).alias("same_profile"),
    )


def assign_company_ids(dim_tenant: DataFrame) -> DataFrame:
    """Set `company_id` to the smallest tenant id in each connected component of similar names."""
    names_df, tenants_df = _index_names(dim_tenant)
    root_lookup = Lookup(
        connected_components(find_single_edit_pairs(names_df)).toDF("id", "root"), "id"
    )
    matched_df = root_lookup.join(tenants_df, "left", spread_by="id_tenant")
    return dim_tenant.join(matched_df, "id_tenant", "left").select(
        "id_tenant", F.coalesce("root", "id", "id_tenant").alias("company_id")
    )


def with_company_totals(members_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Add the company's tenant count and revenue to each row from `assign_company_ids`."""
    revenue_df = facts_df.groupBy("id_tenant").agg(
        F.sum("biaya_akhir").alias("revenue")
    )
    companies_df = (
        members_df.join(revenue_df, "id_tenant", "left")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("company_tenants"),
            total("revenue").alias("company_revenue"),
        )
    )
    enriched_df = Lookup(stage(companies_df), "company_id").join(
        members_df, "inner", spread_by="id_tenant"
    )
    return enriched_df.select(
        "id_tenant", "company_id", "company_tenants", "company_revenue"
    )


def sector_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for the sector spellings that the fixed typo rules miss."""
    approved_df = read_landing(spark, data_dir, "sectors")
    return suggest_sectors(build_tenants_from_landing(spark, data_dir), approved_df)


def similar_tenant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of tenant ids that are likely duplicate registrations of one company."""
    return find_similar_names(build_tenants_from_landing(spark, data_dir))


def tenant_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tenants into companies by transitive name matches, with revenue per company."""
    members_df, star = run_concurrently(
        spark,
        lambda: stage(assign_company_ids(build_tenants_from_landing(spark, data_dir))),
        lambda: build_star_from_landing(spark, data_dir),
    )
    return with_company_totals(members_df, star.fact_bills)
