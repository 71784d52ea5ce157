"""Workforce analytics on Spark: employee and account directories, attendance,
payroll calculations, bulk changes, integrity checks and login-log analysis,
as DataFrame operators over whole tables."""

__version__ = "0.1.0"
