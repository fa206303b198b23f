"""Sinks: catalog tables (append, replace, create, insert, drop) and text/CSV folders."""
