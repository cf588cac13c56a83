"""Fixed layouts of the bid log: the 85 positional fields and the device id columns.

The raw log line carries its fields by position, with no header, so the typed
table is defined entirely by this ordered list of (name, type) pairs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 fields of one bid-log line, in their positional order, with their
# stored types ("string", "int" or "double").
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

LOG_FIELD_COUNT = len(LOG_FIELDS)

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
}


def log_schema() -> T.StructType:
    """The typed bid-log schema, in positional order."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in LOG_FIELDS])


def numeric_fields() -> list[tuple[int, str, str]]:
    """(position, name, type) of every int and double field."""
    return [(i, n, t) for i, (n, t) in enumerate(LOG_FIELDS) if t != "string"]


# Device id columns in priority order with the prefix each id is written with:
# raw ids, then their md5 hashes, then their sha1 hashes; within each group
# imei, mac, openudid, androidid, idfa.
DEVICE_ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM"),
    ("mac", "MC"),
    ("openudid", "OD"),
    ("androidid", "AD"),
    ("idfa", "ID"),
    ("imeimd5", "IMM"),
    ("macmd5", "MCM"),
    ("openudidmd5", "ODM"),
    ("androididmd5", "ADM"),
    ("idfamd5", "IDM"),
    ("imeisha1", "IMS"),
    ("macsha1", "MCS"),
    ("openudidsha1", "ODS"),
    ("androididsha1", "ADS"),
    ("idfasha1", "IDS"),
]
