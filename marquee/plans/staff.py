"""Jobs over the practice database tables: employees, departments and person.

These tables stand for a relational database. Reads "with a query" run the SQL text in
Spark over the table (for a live database, :mod:`marquee.sources.jdbc` sends the same text
to it). Written tables go to a warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import email_domain, normalize_email
from marquee.operators.hierarchy import chain_tops, subtree_sizes
from marquee.operators.joins import lookup_join
from marquee.operators.ranking import top_n_per_group
from marquee.session import new_run_dir
from marquee.sinks.tables import commit_table, current_version, read_versioned, replace_table
from marquee.sources.tables import read_table

EMPLOYEE_COLUMNS = ["id", "name", "department_id", "manager_id", "salary", "hire_date", "email"]


def _employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def _departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "departments")


def _person(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person")


FIRST_EMPLOYEES_QUERY = "SELECT * FROM {table} ORDER BY id LIMIT {n}"


def employees_table_copy(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, n: int = 100
) -> DataFrame:
    """Copy the ``n`` employees with the smallest ids, unchanged, into ``movies_cleaned``.

    The limit is part of the query text, so the engine holding the table applies it (a
    top-k over the scan) instead of shipping the whole table.
    """
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    view = "warehouse_employees"
    _employees(spark, tables_dir).createOrReplaceTempView(view)
    first = spark.sql(FIRST_EMPLOYEES_QUERY.format(table=view, n=int(n)))
    replace_table(first, f"{warehouse}/movies_cleaned")
    return spark.read.parquet(f"{warehouse}/movies_cleaned").select(*EMPLOYEE_COLUMNS)


EMPLOYEES_TABLE_COPY_SQL = FIRST_EMPLOYEES_QUERY.format(table="employees", n=100)


def employees_parallel_extract(
    spark: SparkSession,
    tables_dir: str,
    warehouse: str | None = None,
    jdbc_url: str | None = None,
    num_slices: int = 8,
) -> DataFrame:
    """Extract the whole employees table in parallel id ranges into a Parquet table.

    With ``jdbc_url`` the table is read from that database in ``num_slices`` id ranges at
    once (see :func:`marquee.sources.jdbc.read_in_id_ranges`); otherwise the table in
    ``tables_dir`` is read, which Spark already splits by file blocks. The stored table is
    laid out in id ranges, sorted by id inside each file, so later reads of an id range skip
    the other files and row groups.
    """
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    if jdbc_url:
        from marquee.sources.jdbc import read_in_id_ranges

        source = read_in_id_ranges(spark, jdbc_url, "employees", "id", num_slices)
    else:
        source = _employees(spark, tables_dir)
    laid_out = source.select(*EMPLOYEE_COLUMNS).repartitionByRange("id").sortWithinPartitions("id")
    replace_table(laid_out, f"{warehouse}/employees")
    return spark.read.parquet(f"{warehouse}/employees")


EMPLOYEES_PARALLEL_EXTRACT_SQL = "SELECT * FROM employees"


def department_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department_id of the employees (null included): name, headcount, paid headcount,
    average and maximum salary. Employees are aggregated before the join, so the join pairs
    one row per department with the lookup table."""
    per_department = _employees(spark, tables_dir).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.count("salary").alias("n_paid"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
    )
    names = _departments(spark, tables_dir).select(
        F.col("id").alias("department_id"), F.col("name").alias("department_name")
    )
    joined = per_department.join(names, "department_id", "left")
    return joined.select(
        "department_id", "department_name", "n_employees", "n_paid", "avg_salary", "max_salary"
    )


DEPARTMENT_SALARY_SUMMARY_SQL = """
SELECT e.department_id, d.name AS department_name, count(*) AS n_employees, count(salary) AS n_paid,
       avg(salary) AS avg_salary, max(salary) AS max_salary
FROM employees e LEFT JOIN departments d ON e.department_id = d.id
GROUP BY e.department_id, d.name
"""


def department_tenure_summary(
    spark: SparkSession, tables_dir: str, as_of: str = "2025-07-01"
) -> DataFrame:
    """Per department_id (null included): headcount, first and last hire date, and mean years
    of service on the ``as_of`` date (days / 365.25). Employees are aggregated before the
    lookup of the department name."""
    service_years = F.datediff(F.lit(as_of).cast("date"), F.col("hire_date")) / 365.25
    per_department = _employees(spark, tables_dir).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.min("hire_date").alias("first_hire"),
        F.max("hire_date").alias("last_hire"),
        F.avg(service_years).alias("mean_years_of_service"),
    )
    names = _departments(spark, tables_dir).select(
        F.col("id").alias("department_id"), F.col("name").alias("department_name")
    )
    return per_department.join(names, "department_id", "left").select(
        "department_id", "department_name", "n_employees", "first_hire", "last_hire",
        "mean_years_of_service",
    )


DEPARTMENT_TENURE_SUMMARY_SQL = """
SELECT e.department_id, d.name AS department_name, count(*) AS n_employees,
       min(hire_date) AS first_hire, max(hire_date) AS last_hire,
       avg(date_diff('day', hire_date, DATE '2025-07-01') / 365.25) AS mean_years_of_service
FROM employees e LEFT JOIN departments d ON e.department_id = d.id
GROUP BY e.department_id, d.name
"""


def top_salaries_per_department(
    spark: SparkSession, tables_dir: str, n: int = 3
) -> DataFrame:
    """Employees earning one of the ``n`` highest distinct salaries of their department."""
    paid = _employees(spark, tables_dir).filter(
        F.col("salary").isNotNull() & F.col("department_id").isNotNull()
    )
    # Salaries are ranked once each, so many employees with the same one don't meet in a task.
    salaries = paid.select("department_id", "salary").distinct()
    top = top_n_per_group(
        salaries, ["department_id"], [F.col("salary").desc()], n, rank_col="salary_rank", ranker="dense_rank"
    )
    ranked = paid.join(top, ["department_id", "salary"])
    names = _departments(spark, tables_dir).select(
        F.col("id").alias("department_id"), F.col("name").alias("department_name")
    )
    return ranked.join(names, "department_id", "left").select(
        "department_id", "department_name", "id", "name", "salary",
        F.col("salary_rank").cast("int").alias("salary_rank"),
    )


TOP_SALARIES_PER_DEPARTMENT_SQL = """
SELECT department_id, d.name AS department_name, e.id, e.name, salary, CAST(salary_rank AS INTEGER) AS salary_rank
FROM (SELECT *, dense_rank() OVER (PARTITION BY department_id ORDER BY salary DESC) AS salary_rank
      FROM employees WHERE salary IS NOT NULL AND department_id IS NOT NULL) e
LEFT JOIN departments d ON e.department_id = d.id
WHERE salary_rank <= 3
"""


def employees_above_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees who earn strictly more than their own manager. A manager with a large share
    of all employees under it is joined by broadcast (see ``lookup_join``)."""
    employees = _employees(spark, tables_dir).filter(F.col("salary").isNotNull())
    staff = employees.select("id", "name", "salary", "manager_id")
    managers = employees.select(F.col("id").alias("mid"), F.col("salary").alias("manager_salary"))
    joined = lookup_join(staff, managers, "manager_id", "mid")
    return joined.filter(F.col("salary") > F.col("manager_salary")).select(
        "id", "name", "salary", "manager_id", "manager_salary"
    )


EMPLOYEES_ABOVE_MANAGER_SQL = """
SELECT e.id, e.name, e.salary, e.manager_id, m.salary AS manager_salary
FROM employees e JOIN employees m ON e.manager_id = m.id
WHERE e.salary IS NOT NULL AND m.salary IS NOT NULL AND e.salary > m.salary
"""


def management_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every employee: the top of its management chain, the levels to it, and whether the
    chain ends at a manager id that matches no employee."""
    employees = _employees(spark, tables_dir).select("id", F.col("manager_id").alias("parent"))
    return chain_tops(employees)


MANAGEMENT_CHAIN_DEPTH_SQL = """
WITH RECURSIVE walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM employees
  UNION ALL
  SELECT w.id, e.manager_id, w.depth + 1
  FROM walk w JOIN employees e ON e.id = w.cur
  WHERE e.manager_id IS NOT NULL AND EXISTS (SELECT 1 FROM employees x WHERE x.id = e.manager_id)),
ends AS (SELECT id, arg_max(cur, depth) AS top_id, max(depth) AS depth FROM walk GROUP BY id)
SELECT n.id, n.top_id, CAST(n.depth AS INTEGER) AS depth,
       (t.manager_id IS NOT NULL) AS broken
FROM ends n JOIN employees t ON t.id = n.top_id
"""


def reports_count_transitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every employee: direct reports and all reports below it at any depth."""
    employees = _employees(spark, tables_dir).select("id", F.col("manager_id").alias("parent"))
    return subtree_sizes(employees)


REPORTS_COUNT_TRANSITIVE_SQL = """
WITH RECURSIVE valid AS (
  SELECT e.id, e.manager_id FROM employees e JOIN employees m ON e.manager_id = m.id),
below(top, id) AS (
  SELECT manager_id, id FROM valid
  UNION ALL
  SELECT b.top, v.id FROM below b JOIN valid v ON v.manager_id = b.id)
SELECT e.id,
       (SELECT count(*) FROM valid v WHERE v.manager_id = e.id) AS n_direct,
       (SELECT count(*) FROM below b WHERE b.top = e.id) AS n_total
FROM employees e
"""


# --- person --------------------------------------------------------------------------------


def dedup_person_by_email(person: DataFrame) -> DataFrame:
    """Keep, per normalized e-mail, only the row with the smallest id; null e-mails all stay.

    The smallest id per address comes from a partial aggregation (a popular address is a hot
    key only inside each task's buffer); rows are then kept by a join on the unique id, which
    has no hot key.
    """
    keyed = person.withColumn("_email_key", normalize_email("email"))
    keepers = (
        keyed.filter(F.col("_email_key").isNotNull())
        .groupBy("_email_key")
        .agg(F.min("id").alias("id"))
        .select("id", F.lit(True).alias("_keep"))
    )
    kept = keyed.join(keepers, "id", "left").filter(
        F.col("_keep").isNotNull() | F.col("_email_key").isNull()
    )
    return kept.select("id", "email", "first_name", "last_name")


def person_dedup_keep_lowest_id(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Delete duplicate person rows by e-mail from the versioned ``person`` table, keeping the
    smallest id. The table starts from ``tables_dir`` when the warehouse has none."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    target = f"{warehouse}/person"
    base = current_version(spark, target)
    current = read_versioned(spark, target)
    if current is None:
        current = _person(spark, tables_dir)
    commit_table(dedup_person_by_email(current), target, base=base)
    return read_versioned(spark, target)


PERSON_DEDUP_KEEP_LOWEST_ID_SQL = """
SELECT id, email, first_name, last_name FROM person
WHERE email IS NULL
   OR id = (SELECT min(p.id) FROM person p
            WHERE lower(trim(p.email)) = lower(trim(person.email)))
"""


def person_duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized e-mail addresses used by more than one person row."""
    person = _person(spark, tables_dir).select(normalize_email("email").alias("email"))
    counts = person.filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.filter(F.col("n_rows") > 1)


PERSON_DUPLICATE_EMAILS_SQL = """
SELECT lower(trim(email)) AS email, count(*) AS n_rows FROM person
WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows per e-mail domain (trimmed, lower-cased)."""
    person = _person(spark, tables_dir).select(email_domain("email").alias("domain"))
    return person.filter(F.col("domain").isNotNull()).groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_persons")
    )


EMAIL_DOMAIN_COUNTS_SQL = """
SELECT lower(trim(split_part(email, '@', -1))) AS domain, count(*) AS n_persons
FROM person WHERE email LIKE '%@%' GROUP BY 1
"""
