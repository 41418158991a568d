"""SQL for calculating fines, which reports can run directly or persist as a catalog view."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from pesoledger.functions.dates import Period
from pesoledger.operators.bands import (
    magnitude_sql,
    unambiguous_value_sql,
    build_segments_query,
)
from pesoledger.operators.codes import CodeLists
from pesoledger.operators.key_filter import BloomFilter, create_bloom_filters
from pesoledger.operators.skew import (
    fits_broadcast,
    find_hot_keys_by_column,
    salt_count,
)
from pesoledger.plans.overlapping import run_concurrently
from pesoledger.reports.loans import RETURNED_LATE
from pesoledger.sources.catalog import quoted
from pesoledger.sources.date_keys import period_condition
from pesoledger.sources.schemas import AMOUNT
from pesoledger.sources.warehouse import Warehouse

FINES_VIEW = "late_fines"
VIEW_COLUMNS = "prestamoid, title, student, programme, days_late"

# Relations the fines query needs in addition to loans: code lists, students and books.
CODE_LISTS = ("carrera", "valor_multa_prestamo", "rebaja_multa")
LOOKUP_RELATIONS = ("alumno", "libro", *CODE_LISTS)

# Parent tables that can grow large, keyed by the loan's foreign key column.
_PARENTS = {"alumnoid": "alumno", "libroid": "libro"}


@dataclass(frozen=True)
class _ParentJoin:
    """Strategy for joining late loans to a parent table on ``key``. By default, Spark chooses.

    If the parent is too large to broadcast, ``hot`` keys are salted and parent rows are pruned
    before the shuffle with a Bloom filter built from the late loans' keys.
    """

    key: str
    hot: tuple[int, ...] = ()
    salts: int = 1
    known: BloomFilter | None = None

    @classmethod
    def planned(
        cls, loans: DataFrame, relations: Mapping[str, DataFrame]
    ) -> dict[str, Self]:
        joins = {
            key: cls(key) for key, parent in _PARENTS.items() if parent in relations
        }
        if shuffle_keys := [
            key for key in joins if not fits_broadcast(relations[_PARENTS[key]])
        ]:
            hot_keys = find_hot_keys_by_column(loans, shuffle_keys)
            filters = create_bloom_filters(loans, shuffle_keys)
            for key in shuffle_keys:
                non_null_hot_keys = tuple(
                    value for value in hot_keys[key] if value is not None
                )
                joins[key] = cls(
                    key, non_null_hot_keys, salt_count(loans), filters[key]
                )
        return joins

    def clause(self, prefix: str, parent: str, parent_key: str, columns: str) -> str:
        """Build the JOIN clause that adds the parent's ``columns`` to the ``late`` CTE."""
        projection = f"{parent_key} AS {prefix}_key, {columns}"
        source = parent
        condition = f"{prefix}_key = {self.key}"
        if self.known:
            bloom_query = self.known.query("late", f"bigint({self.key})")
            source += f" WHERE {self.known.admits(f'({bloom_query})', f'bigint({parent_key})')}"
        if self.hot:
            projection += f", explode(sequence(0, {self._pieces(parent_key)} - 1)) AS {prefix}_piece"
            condition += f" AND {prefix}_piece = pmod(hash(prestamoid), {self._pieces(self.key)})"
        return f"JOIN (SELECT {projection} FROM {source}) ON {condition}"

    def _pieces(self, column: str) -> str:
        return f"if({column} IN ({', '.join(f'{value:d}' for value in self.hot)}), {self.salts}, 1)"


def build_fines_query(
    relations: Mapping[str, DataFrame], columns: str, is_due: str = "true"
) -> str:
    """Build SQL for ``fine`` and ``net_fine`` on late returns by students in a known programme.

    Each of ``relations`` appears as a ``{name}`` placeholder; its data is only read here to plan
    the joins. If ``libro`` is included, loans with no matching book are dropped. ``columns`` lists
    the other columns to select. Fines are null if the days late match no band, and the query fails
    if they match more than one.
    """
    is_late = f"{is_due} AND {RETURNED_LATE}"
    joins = _ParentJoin.planned(relations["prestamo"].filter(is_late), relations)
    full_name = "array_join(array(nombre, appaterno, apmaterno), ' ', '') AS student"
    student_join = joins["alumnoid"].clause(
        "student", "{alumno}", "numrun", f"carreraid, {full_name}"
    )
    book_join = ""
    if "libroid" in joins:
        book_join = joins["libroid"].clause(
            "book", "{libro}", "libroid", "nombre_libro AS title"
        )
    bands = """(
        SELECT bigint(desde) AS low, bigint(hasta) - 1 AS high, valor AS value
        FROM {valor_multa_prestamo})"""
    hint = CodeLists(relations["carrera"]).broadcast_hint("course", "rebate", "band")
    fine, is_unambiguous = (
        unambiguous_value_sql(value, "days_late", "valor_multa_prestamo")
        for value in ("value", "true")
    )
    return f"""
WITH late AS (
    SELECT *, bigint(extract(DAY FROM fecha_entrega - fecha_termino)) AS days_late
    FROM {{prestamo}}
    WHERE {is_late}
), priced AS (
    SELECT {hint} late.*, carreraid, student, {"title," if book_join else ""}
        course.descripcion AS programme, coalesce(rebate.valor, 0) AS discount, {fine} AS flat_fine
    FROM late
    {student_join}
    JOIN {{carrera}} AS course ON course.codigo = carreraid
    {book_join}
    LEFT JOIN {{rebaja_multa}} AS rebate ON rebate.codigo = carreraid
    LEFT JOIN ({build_segments_query(bands, AMOUNT)}) AS band
        ON _magnitude = {magnitude_sql("days_late")} AND days_late >= low AND days_late <= high
    WHERE {is_unambiguous}
)
SELECT {columns}, bigint(round(flat_fine)) AS fine,
    bigint(round(flat_fine * ((100 - discount) * 0.01))) AS net_fine
FROM priced
"""


def publish_fines(
    warehouse: Warehouse, aliases: dict[str, str], due_period: Period
) -> str:
    """Create and publish the fines view for loans due in a period and return its public name.

    ``aliases`` maps each relation to its catalog alias. Joins are planned from current table sizes
    and hot keys. Data added later still appears in the view, with any new skew left to Spark's own
    skew join handling.
    """
    sources = {
        relation: aliases[relation] for relation in ("prestamo", *LOOKUP_RELATIONS)
    }
    spark = warehouse.spark
    relations = run_concurrently(
        spark, lambda name: spark.table(quoted(sources[name])), sources
    )
    is_due = period_condition(
        relations["prestamo"].columns, "fecha_termino", due_period
    )
    query = build_fines_query(relations, VIEW_COLUMNS, is_due)
    return warehouse.publish(
        FINES_VIEW, warehouse.create_view(FINES_VIEW, query, **sources)
    )
