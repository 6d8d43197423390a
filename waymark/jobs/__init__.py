"""Job entry points that read tables, apply the plans, persist outputs and return a result.

Every job takes ``(spark, data_dir)``. Jobs that read or write the catalog also take an ``output_dir``
(see ``waymark.workspace.Workspace``), and time-dependent jobs take the run timestamp as ``as_of``.
"""
