"""Settings and SQL fragments shared by the built-in queries.

Each fragment is a list of common table expressions (CTEs) for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources.tables import read_table

DEGREE_THRESHOLD = 15
ITERATIONS = 10

# Plain power iteration needs this many steps to match the solver to about twelve digits.
_SIGMA_ITERATIONS = 40

EDGES = "edges AS (SELECT * FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"

PARSED_LINES = r"""parsed AS (
    SELECT *, try_cast(fields.a AS BIGINT) AS src, try_cast(fields.b AS BIGINT) AS dst
    FROM (SELECT *, regexp_extract(
        line_text, '^([+-]?\d+)[\s\v]+([+-]?\d+)(?:[\s\v]|$)', ['a', 'b']) AS fields FROM edge_lines))"""

FILE_EDGES = f"""{PARSED_LINES},
edges AS MATERIALIZED (SELECT src, dst FROM parsed WHERE src IS NOT NULL AND dst IS NOT NULL)"""

DEGREES = """degrees AS MATERIALIZED (
    SELECT id, count(*) FILTER (incoming) AS in_degree, count(*) FILTER (NOT incoming) AS out_degree,
        count(*) AS degree
    FROM (SELECT src AS id, false AS incoming FROM edges UNION ALL SELECT dst, true FROM edges)
    GROUP BY id)"""

ALL_VERTICES = (
    "vertices AS (SELECT id FROM degrees UNION SELECT id FROM graph_vertices)"
)

FINITE_SCORES = """scores AS (
    SELECT id, if(isfinite(hub), hub, NULL) AS hub,
        if(isfinite(authority), authority, NULL) AS authority
    FROM start_scores)"""

LINKS = "links AS MATERIALIZED (SELECT DISTINCT src, dst FROM edges)"

VALID_CHANGES = """changes AS (
    SELECT DISTINCT *, lower(change_kind) = 'upsert' AS is_live FROM edge_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
        AND lower(change_kind) IN ('upsert', 'delete'))"""

LATEST_CHANGES = f"""{VALID_CHANGES},
latest AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""

CHANGED_EDGES = f"""{EDGES}, {LATEST_CHANGES},
changed AS MATERIALIZED (
    SELECT src, dst, attr, seen_at FROM edges ANTI JOIN latest USING (src, dst)
    UNION ALL SELECT src, dst, attr, changed_at FROM latest WHERE is_live)"""


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawl's raw edges (``src, dst, attr, seen_at``); either endpoint may be null."""
    return read_table(spark, data_dir, "graph_edges")


def pruned_ctes(name: str, threshold: int) -> str:
    """Build the CTE ``name`` of edges whose endpoints both have degree >= ``threshold`` in ``degrees``."""
    vertices_sql = f"(SELECT id FROM degrees WHERE degree >= {threshold})"
    return f"{name} AS MATERIALIZED (SELECT * FROM edges WHERE src IN {vertices_sql} AND dst IN {vertices_sql})"


def update_ctes(
    name: str,
    edges: str,
    initial_sql: str,
    num_updates: int,
    weight: str | tuple[str, str] = "1",
    group_by: str = "0",
) -> str:
    """Build CTEs for ``name(step, part, id, score)``, the unnormalized HITS scores at each step.

    Each ``group_by`` value is a separate ``part``. ``initial_sql`` selects the initial authority scores
    as ``part, id, score``, and odd steps hold hub scores. ``weight`` is either a single expression or
    a pair: one for the hub updates and one for the authority updates.
    """
    hub_weight, authority_weight = (
        (weight, weight) if isinstance(weight, str) else weight
    )
    return f"""{name}_cells AS MATERIALIZED (
    SELECT {group_by} AS part, 0 AS side, dst AS id, src AS receiver, {hub_weight} AS weight FROM {edges}
    UNION ALL SELECT {group_by}, 1, src, dst, {authority_weight} FROM {edges}),
{name}(step, part, id, score) AS (
    SELECT 0, part, id, score::DOUBLE FROM ({initial_sql}) AS start(part, id, score)
    UNION ALL
    SELECT step + 1, part, receiver, sum(weight * score) FROM {name} JOIN {name}_cells USING (part, id)
    WHERE side = step & 1 AND step < {num_updates} GROUP BY ALL)"""


def normalized_scores_ctes(
    name: str, steps_cte: str, hub_step: int, authority_step: int
) -> str:
    """Build the CTE ``name(part, id, hub, authority)`` by L2-normalizing two steps of ``steps_cte``."""
    return f"""{name} AS MATERIALIZED (
    SELECT part, id,
        coalesce(h / nullif(sqrt(sum(h * h) OVER (PARTITION BY part)), 0), 0) AS hub,
        coalesce(a / nullif(sqrt(sum(a * a) OVER (PARTITION BY part)), 0), 0) AS authority
    FROM (
        SELECT part, id, max(score) FILTER (step = {hub_step}) AS h,
            max(score) FILTER (step = {authority_step}) AS a
        FROM {steps_cte} WHERE step IN ({hub_step}, {authority_step}) GROUP BY ALL))"""


def ranking_ctes(
    name: str,
    edges: str = "edges",
    iterations: int = ITERATIONS,
    weight: str = "1",
    group_by: str = "0",
) -> str:
    """Build CTEs for ``name(part, id, hub, authority)``, the standard HITS ranking initialized from in-degrees."""
    initial_sql = f"SELECT {group_by}, dst, sum({weight}) FROM {edges} GROUP BY ALL"
    return f"""{update_ctes(f"{name}_steps", edges, initial_sql, 2 * iterations, weight, group_by)},
{normalized_scores_ctes(name, f"{name}_steps", 2 * iterations - 1, 2 * iterations)}"""


def sigma_ctes(name: str, edges: str = "edges", weight: str = "1") -> str:
    """Build CTEs for ``name(sigma)``, the largest singular value.

    It is estimated as the ratio of the vector norms in the last two power iteration steps.
    """
    initial_sql = (
        f"SELECT 0, dst, 1e-150 * sum(abs({weight})) FROM {edges} GROUP BY ALL"
    )
    last_step = 2 * _SIGMA_ITERATIONS
    return f"""{update_ctes(f"{name}_steps", edges, initial_sql, last_step, weight)},
{name} AS MATERIALIZED (
    SELECT coalesce(sqrt(sum(score * score) FILTER (step = {last_step})
        / sum(score * score) FILTER (step = {last_step - 1})), 0) AS sigma
    FROM {name}_steps WHERE step >= {last_step - 1})"""


def pagerank_ctes(name: str, initial_sql: str, send_condition: str) -> str:
    """Build CTEs for ``name(part, id, pagerank)`` by propagating and summing PageRank deltas.

    ``initial_sql`` selects the initial deltas as ``part, id, delta``.
    """
    return f"""{name}_gains(step, part, id, delta) AS (
    SELECT 0, part, id, delta::DOUBLE FROM ({initial_sql}) AS start(part, id, delta)
    UNION ALL
    SELECT step + 1, part, dst, 0.85 * sum(delta / out_degree)
    FROM {name}_gains JOIN degrees USING (id) JOIN edges ON id = src WHERE {send_condition} GROUP BY ALL),
{name} AS (SELECT part, id, sum(delta) AS pagerank FROM {name}_gains GROUP BY ALL)"""
