"""Typed readers of the raw tables and the step store that holds outputs."""
