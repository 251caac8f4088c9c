"""Declared schemas of the raw inputs the jobs read.

Every read declares its schema, so a scan never infers types and column
pruning reaches the file reader.
"""

from pyspark.sql import types as T

COMMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("author", T.StringType()),
    T.StructField("author_flair_css_class", T.StringType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("controversiality", T.LongType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("distinguished", T.StringType()),
    T.StructField("downs", T.LongType()),
    T.StructField("edited", T.StringType()),
    T.StructField("gilded", T.LongType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("score_hidden", T.BooleanType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("ups", T.LongType()),
])

PAGECOUNTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("size", T.LongType()),
])

# Space-delimited page-count text lines: the hour comes from the file name.
PAGECOUNT_LINE = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("size", T.LongType()),
])

OBSERVATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obstime", T.StringType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

ADJACENCY = T.StructType([T.StructField("line", T.StringType())])

LOGS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("bytes", T.IntegerType()),
    T.StructField("id", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("custid", T.StringType()),
    T.StructField("custname", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("postalcode", T.StringType()),
])

PAYMENTMETHODS = T.StructType([
    T.StructField("pmid", T.StringType()),
    T.StructField("custid", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("expdate", T.StringType()),
    T.StructField("mtype", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("purchid", T.StringType()),
    T.StructField("custid", T.StringType()),
    T.StructField("pmid", T.StringType()),
    T.StructField("amenid", T.StringType()),
    T.StructField("pdate", T.DateType()),
    T.StructField("amount", T.DecimalType(7, 2)),
])

AMENITIES = T.StructType([
    T.StructField("amenid", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("amenity", T.StringType()),
    T.StructField("amname", T.StringType()),
    T.StructField("tags", T.StringType()),
])

POSTAL_PREFIXES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("pcprefix", T.StringType()),
])

TMAX = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("elevation", T.FloatType()),
    T.StructField("tmax", T.FloatType()),
])

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

TABLES = {
    "comments": COMMENTS,
    "pagecounts": PAGECOUNTS,
    "observations": OBSERVATIONS,
    "access_log": ACCESS_LOG,
    "adjacency": ADJACENCY,
    "customers": CUSTOMERS,
    "paymentmethods": PAYMENTMETHODS,
    "purchases": PURCHASES,
    "amenities": AMENITIES,
    "postal_prefixes": POSTAL_PREFIXES,
    "tmax": TMAX,
    "messages": MESSAGES,
    "events": EVENTS,
    "documents": DOCUMENTS,
}
