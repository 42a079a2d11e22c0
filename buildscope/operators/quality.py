"""Audit of the stored tables against their declared keys and constraints.

Each rule is one distributed check: repeated ids by an aggregate, other repeated
values by one joined back to the rows, missing parents by an anti-join, nulls by a filter.  All
checks are unioned into one result of (table_name, rule, id).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

# Declared NOT NULL columns per table (besides the primary key).
NOT_NULL = {
    "users": ["email", "password_hash", "role"],
    "github_integrations": ["github_user_id", "github_login", "access_token"],
    "github_repositories": ["github_repo_id", "owner", "name", "full_name", "clone_url",
                            "default_branch", "webhook_secret"],
    "pipelines": ["repo_url", "repo_name", "branch"],
    "steps": ["name", "command"],
    "logs": ["line"],
}

# Declared UNIQUE column sets.
UNIQUE = {
    "users": [["email"]],
    "github_integrations": [["user_id"], ["github_user_id"]],
    "github_repositories": [["user_id", "github_repo_id"]],
}

# Declared foreign keys: (table, column) -> referenced table (its id).
FOREIGN_KEYS = [
    ("pipelines", "user_id", "users"),
    ("runs", "pipeline_id", "pipelines"),
    ("steps", "run_id", "runs"),
    ("logs", "run_id", "runs"),
    ("logs", "step_id", "steps"),
    ("github_integrations", "user_id", "users"),
    ("github_repositories", "user_id", "users"),
    ("github_repositories", "github_integration_id", "github_integrations"),
    ("github_repositories", "pipeline_id", "pipelines"),
]


#: Rows of a table whose ids one task compares.
TASK_ROWS = 1 << 20


def _spread_ids(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The non-null ids of each table, equal ones together, in tasks of about ``TASK_ROWS``.

    Ids compress so well that tasks sized by shuffled bytes would hold many millions.
    """
    counts = [df.groupBy().agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
              for name, df in tables.items()]
    rows = {r["name"]: r["n"] for r in reduce(DataFrame.unionByName, counts).collect()}
    ids = {name: df.where("id IS NOT NULL").select("id") for name, df in tables.items()}
    return {name: df.repartition(rows[name] // TASK_ROWS + 1, "id") if rows[name] > TASK_ROWS else df
            for name, df in ids.items()}


def _tag(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.col("id").cast("long").alias("id"))


def _repeated(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose value of ``cols`` (all non-null) occurs more than once."""
    present = df
    for c in cols:
        present = present.filter(F.col(c).isNotNull())
    dups = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    return present.join(dups, cols, "left_semi")


def _null_breaches(df: DataFrame, name: str) -> DataFrame:
    """Null primary keys and NOT NULL breaches of one table in a single scan."""
    checks = [F.when(F.col("id").isNull(), F.lit("pk"))]
    checks += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(name, [])]
    rules = F.filter(F.array(*checks), lambda r: r.isNotNull())
    return (df.select("id", F.explode(rules).alias("rule"))
            .select(F.lit(name).alias("table_name"), "rule", F.col("id").cast("long")))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule, id) breach over the seven stored tables."""
    parts: list[DataFrame] = []
    spread = _spread_ids(tables)
    for name, df in tables.items():
        parts.append(_null_breaches(df, name))
        ids = spread[name].groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        parts.append(_tag(ids.where("n > 1"), name, "pk"))
        for cols in UNIQUE.get(name, []):
            parts.append(_tag(_repeated(df.select("id", *cols), cols), name,
                              "unique:" + "+".join(cols)))
    for table, col, parent in FOREIGN_KEYS:
        child = tables[table].select("id", col).filter(F.col(col).isNotNull())
        # only the parents' ids are hashed; the children, of any number, pass by
        keys = tables[parent].select(F.col("id").alias(col)).filter(F.col(col).isNotNull()).hint("shuffle_hash")
        parts.append(_tag(child.join(keys, col, "left_anti"), table, f"fk:{col}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _sql() -> str:
    q = []
    for name in ["users", "github_integrations", "github_repositories", "pipelines", "runs",
                 "steps", "logs"]:
        q.append(f"SELECT '{name}' AS table_name, 'pk' AS rule, id FROM {name} WHERE id IS NULL "
                 f"OR id IN (SELECT id FROM {name} GROUP BY id HAVING count(*) > 1)")
        for col in NOT_NULL.get(name, []):
            q.append(f"SELECT '{name}', 'not_null:{col}', id FROM {name} WHERE {col} IS NULL")
        for cols in UNIQUE.get(name, []):
            tup = ", ".join(cols)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            q.append(f"SELECT '{name}', 'unique:{'+'.join(cols)}', id FROM {name} WHERE {nn} AND "
                     f"({tup}) IN (SELECT ({tup}) FROM {name} WHERE {nn} GROUP BY {tup} "
                     f"HAVING count(*) > 1)")
    for table, col, parent in FOREIGN_KEYS:
        q.append(f"SELECT '{table}', 'fk:{col}', id FROM {table} WHERE {col} IS NOT NULL AND "
                 f"{col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(q) + "\n)"


CONSTRAINT_VIOLATIONS_SQL = _sql()
