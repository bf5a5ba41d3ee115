"""Declared schemas of the tables the jobs read.

Every reader passes these to ``spark.read.schema(...)`` so that a file with a
drifting footer fails loudly instead of silently changing a type.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL_MONEY = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BANK_BRANCH = _struct(
    ("branch_number", T.LongType()), ("branch_name", T.StringType()),
    ("manager_sin", T.LongType()), ("budget", MONEY),
)
BANK_EMPLOYEE = _struct(
    ("sin", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("salary", MONEY), ("branch_number", T.LongType()),
)
BANK_CUSTOMER = _struct(
    ("customer_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("income", MONEY), ("birth_date", T.DateType()),
)
BANK_ACCOUNT = _struct(
    ("acc_number", T.LongType()), ("acc_type", T.StringType()), ("balance", MONEY),
    ("branch_number", T.LongType()),
)
BANK_OWNS = _struct(("customer_id", T.LongType()), ("acc_number", T.LongType()))
BANK_TRANSACTIONS = _struct(
    ("trans_number", T.LongType()), ("acc_number", T.LongType()), ("amount", MONEY),
)
BANK_SIGNUPS = _struct(
    ("signup_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("birth_date", T.DateType()), ("street", T.StringType()), ("city", T.StringType()),
    ("phone", T.StringType()), ("email", T.StringType()), ("signed_up_on", T.DateType()),
)

FLIGHTS = _struct(
    ("flight_id", T.LongType()), ("fl_date", T.DateType()), ("month", T.IntegerType()),
    ("carrier", T.StringType()), ("flight_num", T.IntegerType()),
    ("origincityname", T.StringType()), ("destcityname", T.StringType()),
    ("depdelay", T.DoubleType()), ("arrdelay", T.DoubleType()),
    ("cancelled", T.IntegerType()), ("distance", T.IntegerType()),
)

BOOKS = _struct(
    ("id", T.LongType()), ("goodreads_id", T.IntegerType()), ("author", T.StringType()),
    ("published_date", T.StringType()), ("title", T.StringType()), ("image_url", T.StringType()),
    ("description", T.StringType()), ("created_by", T.StringType()),
    ("created_by_id", T.StringType()), ("avg_rating", T.DoubleType()),
    ("ratings_count", T.IntegerType()), ("ratings_1", T.IntegerType()),
    ("ratings_2", T.IntegerType()), ("ratings_3", T.IntegerType()),
    ("ratings_4", T.IntegerType()), ("ratings_5", T.IntegerType()),
    ("best_season", T.IntegerType()),
)
BOOK_COLUMNS = [f.name for f in BOOKS.fields]

RATINGS = _struct(("id", T.LongType()), ("month", T.IntegerType()), ("rates", T.IntegerType()))

FORM_FIELD = T.StructType([
    T.StructField("name", T.StringType(), True), T.StructField("value", T.StringType(), True),
])
BOOK_CHANGES = _struct(
    ("seq", T.LongType()), ("op", T.StringType()), ("id", T.LongType()),
    ("fields", T.ArrayType(FORM_FIELD, True)), ("submitted_at", T.TimestampType()),
    ("submitted_by", T.StringType()),
)
BOOK_VOTES = _struct(
    ("seq", T.LongType()), ("id", T.LongType()), ("rating", T.StringType()),
    ("voted_at", T.TimestampType()),
)
BOOK_DOCUMENTS = _struct(
    ("doc_key", T.StringType()), ("body", T.StringType()), ("exported_at", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "bank_branch": BANK_BRANCH,
    "bank_employee": BANK_EMPLOYEE,
    "bank_customer": BANK_CUSTOMER,
    "bank_account": BANK_ACCOUNT,
    "bank_owns": BANK_OWNS,
    "bank_transactions": BANK_TRANSACTIONS,
    "bank_signups": BANK_SIGNUPS,
    "flights": FLIGHTS,
    "books": BOOKS,
    "ratings": RATINGS,
    "book_changes": BOOK_CHANGES,
    "book_votes": BOOK_VOTES,
    "book_documents": BOOK_DOCUMENTS,
}
