"""Count the rows that match each of many stored filters, without cross-joining filters and rows.

A filter is evaluated only on the distinct value combinations of the fields it reads, within its scope. If it has
an equality or IN condition on a field, its *pivot*, an equi-join narrows those to the combinations with a listed value.
If it only excludes k values, their counts are subtracted from the total, and its first matching row is found among
the k + 1 values with the smallest first keys. Only the remaining filters are evaluated on all their combinations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.conditions import FilterFields
from termweave.operators.joins import broadcast_or_salted_join, salted_join
from termweave.operators.ordering import order_by, with_row_numbers
from termweave.sources.workspace import materialize, materialize_with_metrics

_FIRST_EQUALITY_TEST = "get(filter(tests, test -> test.operator IN ('=', 'in')), 0)"
_IS_SINGLE_EXCLUSION = (
    "size(tests) = 1 AND get(tests, 0).operator IN ('!=', '<>', 'not in')"
)


def count_matching_rows(
    requests: DataFrame, table: DataFrame, fields: FilterFields, scope: str, key: str
) -> DataFrame:
    """Count the rows of ``table`` that satisfy each request's ``conditions``.

    Adds ``n_rows`` (rows in the request's ``scope``), ``n_passing`` (matching rows) and ``first_key`` (their smallest key).
    """
    requests = materialize(requests)
    filters, metrics = materialize_with_metrics(
        _with_filter_metadata(requests.select(scope, "conditions").distinct(), fields),
        n_filters="count(*)",
        most_forbidden="coalesce(max(if(forbids, size(choices), 0)), 0)",
    )
    group_keys = [scope, "field_bits", "pivot_field"]
    filter_groups = filters.select(group_keys).distinct()
    rows = broadcast_or_salted_join(
        table.select(key, scope, *fields.names),
        filter_groups,
        [scope],
        metrics["n_filters"],
    )
    masked_fields = (
        F.expr(f"if(getbit(field_bits, {bit}) = 1, {n}, NULL) AS {n}")
        for bit, n in enumerate(fields.names)
    )
    combinations = materialize(
        rows.groupBy(*group_keys, *masked_fields)
        .agg(F.expr("count(*) AS n_rows"), F.min(key).alias("first_key"))
        .selectExpr(
            "*",
            f"if(pivot_field = '', 'any', concat('=', {fields.spelled('pivot_field')})) AS slot",
        )
        .where("slot IS NOT NULL")
    )
    value_stats = combinations.unionByName(
        _summarize_field_values(
            combinations, group_keys, metrics["most_forbidden"] + 1
        ),
        True,
    )
    match_counts = (
        salted_join(
            _build_filter_probes(filters),
            value_stats,
            [*group_keys, "slot"],
            ["filter_no"],
        )
        .selectExpr("*", f"{fields.passes('tests')} AS passes")
        .groupBy("filter_no")
        .agg(
            F.expr(
                "sum(n_rows * if(forbids, if(slot = 'total', 1, -1), int(passes))) AS n_passing"
            ),
            F.expr("min(if(passes, first_key, NULL)) AS first_key"),
        )
    )
    filter_stats = (
        filters.select(scope, "conditions", "filter_no")
        .join(match_counts, "filter_no", "left")
        .drop("filter_no")
    )
    scope_sizes, scope_metrics = materialize_with_metrics(
        table.groupBy(scope).agg(F.expr("count(*) AS n_rows")), n_scopes="count(*)"
    )
    joined = salted_join(
        requests, filter_stats, [scope, "conditions"], requests.columns
    )
    return broadcast_or_salted_join(
        joined, scope_sizes, [scope], scope_metrics["n_scopes"], "left"
    ).fillna(0, ["n_rows", "n_passing"])


def _with_filter_metadata(filters: DataFrame, fields: FilterFields) -> DataFrame:
    """Add the non-trivial conditions (``tests``), a bitmask of their fields, and the pivot field with its ``choices``."""
    is_nontrivial = "test.operator != 'not in' OR coalesce(array_size(test.texts), size(test.numbers)) > 0"
    bit_exprs = (
        f"if(array_contains(tests.field, '{name}'), {1 << bit}L, 0)"
        for bit, name in enumerate(fields.names)
    )
    return (
        filters.selectExpr("*", f"filter(conditions, test -> {is_nontrivial}) AS tests")
        .selectExpr(
            "*",
            f"{_IS_SINGLE_EXCLUSION} AS forbids",
            f"if({_IS_SINGLE_EXCLUSION}, tests[0], {_FIRST_EQUALITY_TEST}) AS chosen",
        )
        .selectExpr(
            "* EXCEPT (chosen)",
            "monotonically_increasing_id() AS filter_no",
            f"{' + '.join(bit_exprs)} AS field_bits",
            "coalesce(chosen.field, '') AS pivot_field",
            "array_distinct(coalesce(chosen.texts, CAST(chosen.numbers AS array<string>))) AS choices",
        )
    )


def _build_filter_probes(filters: DataFrame) -> DataFrame:
    value_slots = "transform(choices, choice -> concat('=', choice))"
    slots = f"""CASE WHEN pivot_field = '' THEN array('any') WHEN NOT forbids THEN {value_slots}
        WHEN forall(choices, choice -> choice IS NOT NULL)
        THEN concat({value_slots}, array('total'), CAST(sequence(1, size(choices) + 1) AS array<string>)) END"""
    return filters.selectExpr(
        "* EXCEPT (conditions, choices)", f"explode({slots}) AS slot"
    )


def _summarize_field_values(
    combinations: DataFrame, group_keys: list[str], n_earliest: int
) -> DataFrame:
    """For each single-field group, return a 'total' row and the ``n_earliest`` values by ``first_key``.

    The latter use their row number as ``slot`` and have a zero ``n_rows`` to avoid double counting.
    """
    values = combinations.where("pivot_field != '' AND bit_count(field_bits) = 1")
    totals = values.groupBy(*group_keys).agg(
        F.expr("sum(n_rows) AS n_rows"), F.expr("'total' AS slot")
    )
    earliest = with_row_numbers(values, group_keys, [order_by("first_key")], n_earliest)
    return earliest.selectExpr(
        "* EXCEPT (n_rows, slot, place)", "0L AS n_rows", "string(place) AS slot"
    ).unionByName(totals, allowMissingColumns=True)
