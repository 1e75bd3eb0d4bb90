"""Complete jobs over a folder of tables, each a function of ``(spark, tables_dir)``.

- ``calendar_jobs``: working days and hours, pay dates, date parts and SQL functions.
- ``report_jobs``: names, labels, positions, the employee report and row checks.
- ``customer_jobs``: type 1 loads of the customer dimension.
- ``history_jobs``: type 2 loads of the employee and membership histories.
- ``payroll_jobs``: first salaries, clashes of work and leave, absence by department.
- ``load_jobs``: staged and lookup-driven loads, the insert log, catalog jobs.
- ``stream_jobs``: the streaming insert log, intake of changes and type 2 load.
- ``loading``: the recurring staged-load building blocks the load jobs use.
"""
