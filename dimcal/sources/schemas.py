"""Declared schemas of the tables the jobs read.

Jobs read with these schemas instead of inferring them, so a file that drifts from the
declared shape fails at the scan instead of producing silently different types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEPARTMENTS = T.StructType(
    [
        T.StructField("deptid", T.StringType()),
        T.StructField("deptname", T.StringType()),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("empid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("deptid", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("hiredate", T.DateType()),
        T.StructField("reports_to_id", T.LongType()),
    ]
)

TIME_SPANS = T.StructType(
    [
        T.StructField("span_id", T.LongType()),
        T.StructField("empid", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("start_at", T.TimestampNTZType()),
        T.StructField("end_at", T.TimestampNTZType()),
    ]
)

EMPLOYEE_HISTORY = T.StructType(
    [
        T.StructField("empid", T.LongType()),
        T.StructField("ename", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("deptno", T.IntegerType()),
        T.StructField("is_valid", T.BooleanType()),
    ]
)

EMPLOYEE_UPDATES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("empid", T.LongType()),
        T.StructField("ename", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("deptno", T.IntegerType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CUSTOMER_MASTER = T.StructType(
    [
        T.StructField("c_mobile", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_dob", T.DateType()),
        T.StructField("c_email", T.StringType()),
        T.StructField("c_insert_dt", T.DateType()),
        T.StructField("c_update_dt", T.DateType()),
    ]
)

CUSTOMER_FEED = T.StructType(
    [
        T.StructField("c_mobile", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_dob", T.DateType()),
        T.StructField("c_email", T.StringType()),
    ]
)

MEMBER_HISTORY = T.StructType(
    [
        T.StructField("cust_id", T.LongType()),
        T.StructField("cust_name", T.StringType()),
        T.StructField("loc", T.StringType()),
        T.StructField("membership", T.StringType()),
        T.StructField("active", T.StringType()),
    ]
)

MEMBER_STAGING = T.StructType(
    [
        T.StructField("cust_id", T.LongType()),
        T.StructField("cust_name", T.StringType()),
        T.StructField("loc", T.StringType()),
        T.StructField("membership", T.StringType()),
        T.StructField("load_no", T.IntegerType()),
        T.StructField("staged_at", T.TimestampNTZType()),
    ]
)

EMP_STAGING = T.StructType(
    [
        T.StructField("eid", T.StringType()),
        T.StructField("ename", T.StringType()),
        T.StructField("esal", T.IntegerType()),
        T.StructField("edept", T.IntegerType()),
        T.StructField("load_no", T.IntegerType()),
        T.StructField("staged_at", T.TimestampNTZType()),
    ]
)

LOAD_LOOKUP = T.StructType(
    [
        T.StructField("src_schema", T.StringType()),
        T.StructField("src_table", T.StringType()),
        T.StructField("trg_schema", T.StringType()),
        T.StructField("trg_table", T.StringType()),
    ]
)

#: Every table the jobs know, by its file name in a table folder.
TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "time_spans": TIME_SPANS,
    "employee_history": EMPLOYEE_HISTORY,
    "employee_updates": EMPLOYEE_UPDATES,
    "customer_master": CUSTOMER_MASTER,
    "customer_feed": CUSTOMER_FEED,
    "member_history": MEMBER_HISTORY,
    "member_staging": MEMBER_STAGING,
    "emp_staging": EMP_STAGING,
    "load_lookup": LOAD_LOOKUP,
}
