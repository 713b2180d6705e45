"""The bid log's fixed, positional 85-column layout and the identifier columns.

The raw log is comma-separated text with no header; a field's meaning is its
position. The list below is the column at each position (0..84) with its type,
in file order. Every job in the package relies on these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Position order of the 85 log fields: (name, type), position 0 first.
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"),
    ("advertisersid", "int"),
    ("adorderid", "int"),
    ("adcreativeid", "int"),
    ("adplatformproviderid", "int"),
    ("sdkversion", "string"),
    ("adplatformkey", "string"),
    ("putinmodeltype", "int"),
    ("requestmode", "int"),
    ("adprice", "double"),
    ("adppprice", "double"),
    ("requestdate", "string"),
    ("ip", "string"),
    ("appid", "string"),
    ("appname", "string"),
    ("uuid", "string"),
    ("device", "string"),
    ("client", "int"),
    ("osversion", "string"),
    ("density", "string"),
    ("pw", "int"),
    ("ph", "int"),
    ("long", "string"),
    ("lat", "string"),
    ("provincename", "string"),
    ("cityname", "string"),
    ("ispid", "int"),
    ("ispname", "string"),
    ("networkmannerid", "int"),
    ("networkmannername", "string"),
    ("iseffective", "int"),
    ("isbilling", "int"),
    ("adspacetype", "int"),
    ("adspacetypename", "string"),
    ("devicetype", "int"),
    ("processnode", "int"),
    ("apptype", "int"),
    ("district", "string"),
    ("paymode", "int"),
    ("isbid", "int"),
    ("bidprice", "double"),
    ("winprice", "double"),
    ("iswin", "int"),
    ("cur", "string"),
    ("rate", "double"),
    ("cnywinprice", "double"),
    ("imei", "string"),
    ("mac", "string"),
    ("idfa", "string"),
    ("openudid", "string"),
    ("androidid", "string"),
    ("rtbprovince", "string"),
    ("rtbcity", "string"),
    ("rtbdistrict", "string"),
    ("rtbstreet", "string"),
    ("storeurl", "string"),
    ("realip", "string"),
    ("isqualityapp", "int"),
    ("bidfloor", "double"),
    ("aw", "int"),
    ("ah", "int"),
    ("imeimd5", "string"),
    ("macmd5", "string"),
    ("idfamd5", "string"),
    ("openudidmd5", "string"),
    ("androididmd5", "string"),
    ("imeisha1", "string"),
    ("macsha1", "string"),
    ("idfasha1", "string"),
    ("openudidsha1", "string"),
    ("androididsha1", "string"),
    ("uuidunknow", "string"),
    ("userid", "string"),
    ("iptype", "int"),
    ("initbidprice", "double"),
    ("adpayment", "double"),
    ("agentrate", "double"),
    ("lomarkrate", "double"),
    ("adxrate", "double"),
    ("title", "string"),
    ("keywords", "string"),
    ("tagid", "string"),
    ("callbackdate", "string"),
    ("channelid", "string"),
    ("mediatype", "int"),
]

FIELD_COUNT = len(LOG_FIELDS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

LOG_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in LOG_FIELDS])

NUMERIC_FIELDS: list[tuple[int, str, str]] = [
    (pos, name, typ) for pos, (name, typ) in enumerate(LOG_FIELDS) if typ != "string"
]

# Device-ID columns in priority order, with the prefix of their device kind.
# Raw IDs first, then their md5 digests, then their sha1 digests.
DEVICE_KINDS: list[tuple[str, str]] = [
    ("imei", "IM"),
    ("mac", "MC"),
    ("idfa", "ID"),
    ("openudid", "OD"),
    ("androidid", "AD"),
]

ID_COLUMNS: list[tuple[str, str]] = (
    [(kind, prefix) for kind, prefix in DEVICE_KINDS]
    + [(kind + "md5", prefix) for kind, prefix in DEVICE_KINDS]
    + [(kind + "sha1", prefix) for kind, prefix in DEVICE_KINDS]
)

assert FIELD_COUNT == 85
