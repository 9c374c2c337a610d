"""A deduplicating writer and splittable reader for web archives (WARC 1.1, ISO 28500), one gzip member per record.

Tasks open files through PyArrow, so archives can be stored on any file system that both PyArrow and Spark can access.
"""

from ratingshift.llm.warc.reader import read_warc
from ratingshift.llm.warc.writer import write_warc

__all__ = ["read_warc", "write_warc"]
