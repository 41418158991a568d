"""Public aliases for the relations that the library reports read."""

from collections.abc import Collection
from functools import partial

from pesoledger.functions.dates import Period
from pesoledger.plans.overlapping import run_concurrently
from pesoledger.sources.warehouse import Warehouse

# Maps each library relation to its source extract and the query that defines its view.
LIBRARY_RELATIONS = {
    "alumno": ("cliente", "SELECT * FROM {source} WHERE carreraid IS NOT NULL"),
    "prestamo": ("prestamo", "SELECT * FROM {source}"),
    "libro": ("libro", "SELECT * FROM {source}"),
    "ejemplar": (
        "libro",
        "SELECT explode(ejemplares) AS ejemplarid, libroid FROM {source}",
    ),
    "carrera": ("catalogo", "SELECT * FROM {source} WHERE tabla = 'carrera'"),
    "valor_multa_prestamo": (
        "catalogo",
        "SELECT * FROM {source} WHERE tabla = 'valor_multa_prestamo'",
    ),
    "rebaja_multa": ("catalogo", "SELECT * FROM {source} WHERE tabla = 'rebaja_multa'"),
}


def relation_alias(relation: str) -> str:
    return f"library_{relation}"


def publish_relations(
    warehouse: Warehouse,
    data_dir: str,
    relations: Collection[str] = LIBRARY_RELATIONS,
    loans: str | None = None,
) -> dict[str, str]:
    """Create a view per relation in the owner's namespace and return their public aliases.

    ``loans`` is the qualified name of a table that overrides the loans extract. Nothing is
    published unless all required extracts pass validation.
    """
    spark, sources = warehouse.spark, {"prestamo": loans} if loans else {}
    extracts = {
        LIBRARY_RELATIONS[relation][0] for relation in relations
    } - sources.keys()
    sources |= run_concurrently(
        spark, partial(warehouse.guarded_extract, data_dir), sorted(extracts)
    )

    def publish_relation(relation: str) -> str:
        extract, query = LIBRARY_RELATIONS[relation]
        view_name = warehouse.create_view(relation, query, source=sources[extract])
        return warehouse.publish(relation_alias(relation), view_name)

    return run_concurrently(spark, publish_relation, relations)


def publish_for_period(
    warehouse: Warehouse,
    data_dir: str,
    relations: Collection[str],
    time_col: str,
    period: Period,
) -> dict[str, str]:
    """Publish ``relations`` plus loans, for a report on loans with ``time_col`` in ``period``.

    If any loan files fall outside the period, the returned loans alias refers to a view that
    prunes them.
    """
    aliases = publish_relations(warehouse, data_dir, ("prestamo", *relations))
    if pruned := warehouse.guarded_period(data_dir, "prestamo", time_col, period):
        aliases["prestamo"] = warehouse.publish(
            relation_alias(pruned.rpartition(".")[2]), pruned
        )
    return aliases
