"""Employee table jobs: typed load with whole-batch validation, hire-date parsing, integrity
checks, manager lookups, hierarchy depth, subtrees, cascading deletes, id assignment and the
merge of a change batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon import tables, workspace
from quillon.functions.dates import parse_short_date
from quillon.operators import hierarchy, integrity, merge, ordered
from quillon.sources import catalog, versions

PERSON_COLUMNS = ["first_name", "last_name", "email", "phone", "hire_date", "manager_id", "job_title"]
EMPLOYEE_COLUMNS = ["employee_id", *PERSON_COLUMNS]

# Column limits of the employee table: names, e-mail and title at most 255 characters, phone
# at most 50, all required; the hire date is required and must parse as DD-MON-YY.
EMPLOYEE_RULES = (
    integrity.ColumnRule("first_name", max_length=255),
    integrity.ColumnRule("last_name", max_length=255),
    integrity.ColumnRule("email", max_length=255),
    integrity.ColumnRule("phone", max_length=50),
    integrity.ColumnRule("hire_date", parses=parse_short_date),
    integrity.ColumnRule("job_title", max_length=255),
)

EMPLOYEE_TABLE_DDL = (
    "employee_id BIGINT, first_name VARCHAR(255), last_name VARCHAR(255), email VARCHAR(255), "
    "phone VARCHAR(50), hire_date DATE, manager_id BIGINT, job_title VARCHAR(255)"
)

_MONTHS = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"
def _hire_day_sql(col: str = "hire_date") -> str:
    d = f"CAST(substr({col}, 1, 2) AS INTEGER)"
    m = f"list_position({_MONTHS}, upper(substr({col}, 4, 3)))"
    yy = f"CAST(substr({col}, 8, 2) AS INTEGER)"
    y = f"(CASE WHEN {yy} < 50 THEN 2000 + {yy} ELSE 1900 + {yy} END)"
    return (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}$') AND {m} IS NOT NULL "
        f"AND {d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END"
    )


HIRE_DATES_SQL = f"SELECT employee_id, hire_date AS hire_text, {_hire_day_sql()} AS hire_day FROM employees"

COLUMN_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        f"SELECT employee_id, '{c}' AS column_name, CASE WHEN {c} IS NULL THEN 'null' ELSE 'too_long' END AS violation "
        f"FROM employees WHERE {c} IS NULL OR length({c}) > {n}"
        for c, n in [("first_name", 255), ("last_name", 255), ("email", 255), ("phone", 50), ("job_title", 255)]
    ]
    + [
        "SELECT employee_id, 'hire_date', CASE WHEN hire_date IS NULL THEN 'null' ELSE 'invalid' END FROM employees "
        f"WHERE hire_date IS NULL OR ({_hire_day_sql()}) IS NULL"
    ]
)

LOADED_EMPLOYEES_SQL = f"""
SELECT employee_id, first_name, last_name, email, phone, {_hire_day_sql()} AS hire_date, manager_id, job_title
FROM employees
WHERE first_name IS NOT NULL AND length(first_name) <= 255 AND last_name IS NOT NULL AND length(last_name) <= 255
  AND email IS NOT NULL AND length(email) <= 255 AND phone IS NOT NULL AND length(phone) <= 50
  AND job_title IS NOT NULL AND length(job_title) <= 255 AND ({_hire_day_sql()}) IS NOT NULL
"""

CHANGE_KEY_VIOLATIONS_SQL = """
SELECT employee_id, count(*) AS rows FROM employee_changes GROUP BY employee_id
HAVING employee_id IS NULL OR count(*) > 1
"""

ORPHANS_SQL = """
SELECT e.employee_id, e.manager_id FROM employees e
WHERE e.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.employee_id = e.manager_id)
"""

WITH_MANAGER_SQL = """
SELECT e.employee_id, e.manager_id, m.first_name AS manager_first_name, m.last_name AS manager_last_name,
       m.job_title AS manager_job_title
FROM employees e LEFT JOIN employees m ON m.employee_id = e.manager_id
"""

LEVELS_SQL = """
WITH RECURSIVE t(employee_id, root_id, depth) AS (
  SELECT employee_id, employee_id, 0 FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, t.root_id, t.depth + 1 FROM employees e JOIN t ON e.manager_id = t.employee_id
)
SELECT employee_id, root_id, CAST(depth AS INTEGER) AS depth FROM t
"""

IT_MANAGER_SUBTREES_SQL = """
WITH RECURSIVE t(start_id, employee_id, depth) AS (
  SELECT employee_id, employee_id, 0 FROM employees WHERE job_title = 'IT Manager'
  UNION
  SELECT t.start_id, e.employee_id, t.depth + 1 FROM t JOIN employees e ON e.manager_id = t.employee_id
  WHERE e.employee_id <> t.start_id
)
SELECT start_id, employee_id, CAST(min(depth) AS INTEGER) AS depth FROM t GROUP BY 1, 2
"""

STOCK_MANAGER_CASCADE_SQL = """
WITH RECURSIVE d(employee_id) AS (
  SELECT employee_id FROM employees WHERE job_title = 'Stock Manager'
  UNION
  SELECT e.employee_id FROM employees e JOIN d ON e.manager_id = d.employee_id
)
SELECT employee_id, manager_id FROM employees WHERE employee_id NOT IN (SELECT employee_id FROM d)
"""

ID_ASSIGN_SQL = """
WITH m AS (
  SELECT coalesce(max(employee_id), 0) AS top FROM (
    SELECT employee_id FROM employees UNION ALL SELECT employee_id FROM employee_changes)
)
SELECT change_id, employee_id FROM employee_changes WHERE employee_id IS NOT NULL
UNION ALL
SELECT change_id, (SELECT top FROM m) + row_number() OVER (ORDER BY changed_at, change_id)
FROM employee_changes WHERE employee_id IS NULL
"""

LATEST_CHANGE_SQL = """
SELECT employee_id, arg_max(change_id, (changed_at, change_id)) AS change_id, max(changed_at) AS changed_at
FROM employee_changes WHERE employee_id IS NOT NULL GROUP BY employee_id
"""

UPSERT_SQL = f"""
WITH w AS (
  SELECT * FROM employee_changes c WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT coalesce(w.employee_id, b.employee_id) AS employee_id,
       {", ".join(f"CASE WHEN w.change_id IS NOT NULL THEN w.{c} ELSE b.{c} END AS {c}" for c in PERSON_COLUMNS)}
FROM employees b FULL OUTER JOIN w ON b.employee_id = w.employee_id
"""

EMPLOYEE_VERSIONS_SQL = f"""
WITH v AS (
  SELECT employee_id, NULL::TIMESTAMPTZ AS valid_from, {", ".join(PERSON_COLUMNS)} FROM employees
  UNION ALL
  SELECT employee_id, changed_at, {", ".join(PERSON_COLUMNS)} FROM employee_changes WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY change_id DESC) = 1
), w AS (SELECT *, lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM v)
SELECT employee_id, valid_from, valid_to, valid_to IS NULL AS is_current, {", ".join(PERSON_COLUMNS)} FROM w
"""


def _employees(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "employees")


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "employee_changes")


def load_employee_batch(spark: SparkSession, batch: DataFrame, database: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Create the typed table, validate the whole batch, insert the rows that break no rule
    with a column list, and write the violations aside. Returns (table, violations)."""
    catalog.ensure_database(spark, database)
    full = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({EMPLOYEE_TABLE_DDL}) USING parquet")
    violations_path = workspace.new_folder(spark, f"{table}-violations")
    integrity.rule_violations(batch, "employee_id", EMPLOYEE_RULES).write.mode("overwrite").parquet(violations_path)
    valid = batch.filter(integrity.rows_passing(batch, EMPLOYEE_RULES)).withColumn(
        "hire_date", parse_short_date(F.col("hire_date"))
    )
    view = f"employee_batch_{uuid.uuid4().hex[:8]}"
    valid.createOrReplaceTempView(view)
    cols = ", ".join(EMPLOYEE_COLUMNS)
    spark.sql(f"INSERT INTO {full} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(full), spark.read.parquet(violations_path)


def employees_load(spark: SparkSession, root: str) -> DataFrame:
    table, _ = load_employee_batch(spark, _employees(spark, root), "hr", f"employees_{uuid.uuid4().hex[:8]}")
    return table


def employee_hire_dates(spark: SparkSession, root: str) -> DataFrame:
    e = _employees(spark, root)
    return e.select("employee_id", F.col("hire_date").alias("hire_text"), parse_short_date(F.col("hire_date")).alias("hire_day"))


def employee_column_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.rule_violations(_employees(spark, root), "employee_id", EMPLOYEE_RULES)


def employee_change_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.key_violations(_changes(spark, root), ["employee_id"])


def employee_orphans(spark: SparkSession, root: str) -> DataFrame:
    e = _employees(spark, root).select("employee_id", "manager_id")
    ids = _employees(spark, root).select(F.col("employee_id").alias("known_id"))
    return integrity.orphans(e, ids, {"manager_id": "known_id"})


def employee_with_manager(spark: SparkSession, root: str) -> DataFrame:
    e = _employees(spark, root).select("employee_id", "manager_id", "first_name", "last_name", "job_title")
    out = hierarchy.with_parent(e, "employee_id", "manager_id", ["first_name", "last_name", "job_title"], "manager_")
    return out.select("employee_id", "manager_id", "manager_first_name", "manager_last_name", "manager_job_title")


def employee_levels(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.levels(_employees(spark, root).select("employee_id", "manager_id"), "employee_id", "manager_id")


def employee_subtrees(spark: SparkSession, root: str, title: str = "IT Manager") -> DataFrame:
    e = _employees(spark, root).select("employee_id", "manager_id", "job_title")
    return hierarchy.subtrees(e, "employee_id", "manager_id", F.col("job_title") == title)


def employee_cascade_delete(spark: SparkSession, root: str, title: str = "Stock Manager") -> DataFrame:
    e = _employees(spark, root).select("employee_id", "manager_id", "job_title")
    left = hierarchy.cascade_delete(e, "employee_id", "manager_id", F.col("job_title") == title)
    return left.select("employee_id", "manager_id")


def with_new_ids(spark: SparkSession, employees: DataFrame, changes: DataFrame) -> DataFrame:
    """``changes`` with the next free ids for new hires, in the order of their changes."""
    ids = employees.select("employee_id").unionByName(changes.select("employee_id"))
    top = F.coalesce(ids.agg(F.max("employee_id")).scalar(), F.lit(0))
    return integrity.assign_ids(spark, changes, "employee_id", ["changed_at", "change_id"], top)


def employee_id_assign(spark: SparkSession, root: str) -> DataFrame:
    changes = _changes(spark, root).select("change_id", "employee_id", "changed_at")
    return with_new_ids(spark, _employees(spark, root), changes).select("change_id", "employee_id")


def winning_changes(changes: DataFrame) -> DataFrame:
    """Newest change per employee: latest changed_at, ties by the larger change_id."""
    known = changes.filter(F.col("employee_id").isNotNull())
    return merge.latest(known, ["employee_id"], [F.col("changed_at"), F.col("change_id")], ["change_id", "changed_at", *PERSON_COLUMNS])


def employee_latest_change(spark: SparkSession, root: str) -> DataFrame:
    return winning_changes(_changes(spark, root)).select("employee_id", "change_id", "changed_at")


def version_history(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each employee with the time it was valid: the row of the base table, from
    ever, then one version per time of change (the change with the largest id)."""
    known = changes.filter(F.col("employee_id").isNotNull())
    later = merge.latest(known, ["employee_id", "changed_at"], [F.col("change_id")], PERSON_COLUMNS)
    later = ordered.next_value(later, "employee_id", ["changed_at"], "changed_at", "valid_to")
    first_change = known.groupBy("employee_id").agg(F.min("changed_at").alias("valid_to"))
    first = base.join(first_change, "employee_id", "left").withColumn("changed_at", F.lit(None).cast("timestamp"))
    return first.unionByName(later).select(
        "employee_id", F.col("changed_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), *PERSON_COLUMNS
    )


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    return version_history(_employees(spark, root), _changes(spark, root))


def employee_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change batch into the employee table, written as a new table; the base table
    is only read."""
    merged = merge.upsert(_employees(spark, root), winning_changes(_changes(spark, root)), "employee_id", PERSON_COLUMNS, "change_id")
    path = workspace.new_folder(spark, "employees-merged")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*EMPLOYEE_COLUMNS)


def load_changes(spark: SparkSession, table: str, changes: DataFrame, rejects: str) -> int:
    """Load a batch of changes into the versioned table in folder ``table``; returns the new version.

    New hires get ids. A change is rejected if it breaks a column rule, or if it names a manager who is
    in neither the table nor the rest of the batch; rejected ones are written to the new folder
    ``rejects`` with all reasons. The newest accepted change of an employee replaces the whole row."""
    employees = versions.read(spark, table)
    batch = with_new_ids(spark, employees, changes).checkpoint()
    fit = batch.where(integrity.rows_passing(batch, EMPLOYEE_RULES))
    accepted = integrity.with_known_references(fit, "employee_id", "manager_id", employees.select("employee_id")).checkpoint()

    broken = integrity.rule_violations(batch, "change_id", EMPLOYEE_RULES).groupBy("change_id").agg(
        F.sort_array(F.collect_list(F.concat_ws(": ", "column_name", "violation"))).alias("reasons")
    )
    reasons = F.coalesce("reasons", F.array(F.lit("manager_id: unknown"))).alias("reasons")
    rejected = batch.join(accepted.select("change_id"), "change_id", "left_anti").join(broken, "change_id", "left")
    rejected.select(*batch.columns, reasons).write.parquet(rejects)

    return versions.merge(
        winning_changes(accepted), table, lambda rows, newest: merge.upsert(rows, newest, "employee_id", PERSON_COLUMNS, "change_id")
    )


def employee_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """The employee table after loading the change batch under the table's rules."""
    out = workspace.new_folder(spark, "employee-load")
    versions.create(_employees(spark, root), f"{out}/table", "employee_id")
    load_changes(spark, f"{out}/table", _changes(spark, root), f"{out}/rejects")
    return versions.read(spark, f"{out}/table").select(*EMPLOYEE_COLUMNS)
