"""Monitoring of high-volume betting feeds on Apache Spark."""
