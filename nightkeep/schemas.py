"""The declared schema of every input table.

The app's database has no keys or constraints, so all columns are nullable and duplicates can occur.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
RATE = DecimalType(5, 2)
STRING = StringType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


USERS = _build_schema(
    uid=LONG,
    del_yn=STRING,
    continue_num=LONG,
    activity_num=LONG,
    following_num=LONG,
    follower_num=LONG,
    reg_dt=TIMESTAMP,
)
ACTIVITY = _build_schema(
    id=LONG, uid=LONG, reg_dt=TIMESTAMP, del_yn=STRING, like_cnt=LONG, reply_cnt=LONG
)
REACTION = _build_schema(
    id=LONG,
    activity_id=LONG,
    uid=LONG,
    del_yn=STRING,
    reg_dt=TIMESTAMP,
    del_dt=TIMESTAMP,
)
FOLLOW = _build_schema(
    uid=LONG, following_uid=LONG, del_yn=STRING, reg_dt=TIMESTAMP, del_dt=TIMESTAMP
)
APP_CONTENT = _build_schema(id=LONG, del_yn=STRING, like_cnt=LONG)
CONTENT_LIKE = _build_schema(
    content_id=LONG, uid=LONG, del_yn=STRING, reg_dt=TIMESTAMP, del_dt=TIMESTAMP
)
PUSH_FATIGUE = _build_schema(uid=LONG, sent_at=TIMESTAMP)
FEED_RESPONSES = _build_schema(
    response_id=LONG, run_id=STRING, fetched_at=TIMESTAMP, body=STRING
)
ACTIVITY_LOG = _build_schema(
    id=LONG, version_num=LONG, del_yn=STRING, arrived_at=TIMESTAMP
)
REACTION_LOG = _build_schema(
    id=LONG, activity_id=LONG, version_num=LONG, del_yn=STRING, arrived_at=TIMESTAMP
)
ACCOUNT_REVIEW = _build_schema(uid=LONG, automated_yn=STRING, reviewed_at=TIMESTAMP)

# The partition column for posts stored by day.
POST_DAY = "reg_day"

# The vendor's product fields, in the column order of the staging table.
FEED_PRODUCTS = _build_schema(
    rmIdBuyCntFlagCd=STRING,
    discountRate=RATE,
    mdCode=STRING,
    endDate=STRING,
    discountPrice=LONG,
    mmsGoodsImg=STRING,
    srchKeyword=STRING,
    limitDay=INT,
    content=STRING,
    goodsImgB=STRING,
    goodsTypeNm=STRING,
    validPrdDay=STRING,
    goodsComName=STRING,
    goodsName=STRING,
    mmsReserveFlag=STRING,
    goodsStateCd=STRING,
    brandCode=STRING,
    goodsNo=LONG,
    brandName=STRING,
    mmsBarcdCreateYn=STRING,
    salePrice=LONG,
    brandIconImg=STRING,
    goodsComId=STRING,
    affiliateId=STRING,
    rmCntFlag=STRING,
    goodsCode=STRING,
    goodsTypeDtlNm=STRING,
    category1Seq=INT,
    goodsImgS=STRING,
    affiliate=STRING,
    validPrdTypeCd=STRING,
    saleDateFlag=STRING,
    realPrice=LONG,
)

# The shop's catalog, in its column order.
GOODS = _build_schema(
    goods_name=STRING,
    goods_code=STRING,
    goods_img_s=STRING,
    goods_img_b=STRING,
    limit_day=INT,
    sale_price=LONG,
    discount_price=LONG,
    content=STRING,
    brand_name=STRING,
    brand_icon_img=STRING,
    discount_rate=RATE,
    sale_yn=STRING,
    del_yn=STRING,
    reg_dt=TIMESTAMP,
    mod_dt=TIMESTAMP,
    del_dt=TIMESTAMP,
    buy_cnt=LONG,
    order_num=LONG,
    category_id=LONG,
)

# The tables used by the nightly run.
TABLES = {
    "users": USERS,
    "activity": ACTIVITY,
    "activity_like": REACTION,
    "reply": REACTION,
    "follow": FOLLOW,
    "app_content": APP_CONTENT,
    "content_like": CONTENT_LIKE,
    "push_fatigue": PUSH_FATIGUE,
    "feed_responses": FEED_RESPONSES,
    "feed_products": FEED_PRODUCTS,
    "goods": GOODS,
}
# The nightly tables plus those needed only by some reports and streams.
INPUTS = TABLES | {
    "activity_log": ACTIVITY_LOG,
    "activity_like_log": REACTION_LOG,
    "reply_log": REACTION_LOG,
    "account_review": ACCOUNT_REVIEW,
}


def validate_schema(table: str, actual_schema: StructType) -> StructType:
    """Validate a table's schema and return its declared columns followed by any extra columns.

    Spark reads a missing column as nulls, so a missing ``del_yn`` would zero every counter.
    A missing column or a type mismatch therefore raises a ``SchemaError`` naming the column.
    Collated strings are read as plain strings; the comparison mode is a job option.
    """
    expected_schema = INPUTS[table]
    actual_types = {
        f.name: STRING if isinstance(f.dataType, StringType) else f.dataType
        for f in actual_schema
    }
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return StructType(
        expected_schema.fields
        + [f for f in actual_schema if f.name not in expected_schema.names]
    )
