"""Readers and writers: text lines, photo records, region boxes, count stores and text sinks."""
