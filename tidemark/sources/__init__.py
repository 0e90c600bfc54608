"""Readers and writers: raw tables, text logs, Kafka topics and the console."""
