"""Limit and pagination options for search requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Paging:
    """A limit or a page. Each field is a constant or a nullable column of the requests.

    Attributes:
        limit: the maximum number of hits to return; None returns all.
        per_page: if 1 or more, return one page of this size, and ignore ``limit``.
        page: the 1-based page number; lower values return the first page.
        total_count: overrides ``Settings.total_count``.
    """

    limit: int | Column | None = None
    per_page: int | Column | None = None
    page: int | Column | None = None
    total_count: bool | Column | None = None

    def applied(self, requests: DataFrame, default_total_count: bool) -> DataFrame:
        """Add ``paging``, a struct of ``is_paged``, ``skipped``, ``last_place`` and ``exact_total``."""
        options = F.struct(
            F.lit(self.limit).cast("bigint").alias("take"),
            F.lit(self.per_page).cast("bigint").alias("size"),
            F.lit(self.page).cast("bigint").alias("page"),
            F.lit(self.total_count).cast("boolean").alias("total"),
        )
        page = "greatest(paging.page, 1)"
        resolved = f"""named_struct(
            'is_paged', coalesce(paging.size >= 1, false),
            'skipped', if(paging.size >= 1, ({page} - 1) * paging.size, 0L),
            'last_place', if(paging.size >= 1, {page} * paging.size, paging.take),
            'exact_total', coalesce(paging.total, {default_total_count}))"""
        return requests.withColumn("paging", options).withColumn(
            "paging", F.expr(resolved)
        )


NO_PAGING = Paging()
