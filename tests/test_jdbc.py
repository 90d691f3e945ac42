"""Tests for JDBC tables, using the embedded in-memory Derby database bundled with Spark."""

from contextlib import closing
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from nearcast.sources.base import Batch
from nearcast.sources.jdbc import JdbcTable
from nearcast.sources.tables import ParquetTable
from nearcast.streaming.advertising import advertise
from tests.helpers import TopicFeed, make_ping, collect_sorted

FEEDBACK_DDL = """CREATE TABLE feedback (
    id int GENERATED ALWAYS AS IDENTITY PRIMARY KEY,
    restaurant_id varchar(99) NOT NULL, adv_campaign_id varchar(99) NOT NULL, adv_campaign_content varchar(99) NOT NULL,
    adv_campaign_owner varchar(99) NOT NULL, adv_campaign_owner_contact varchar(99) NOT NULL,
    adv_campaign_datetime_start bigint NOT NULL, adv_campaign_datetime_end bigint NOT NULL,
    datetime_created bigint NOT NULL, client_id varchar(99) NOT NULL, trigger_datetime_created int NOT NULL,
    feedback clob)"""


class Database:
    def __init__(self, spark):
        self._spark = spark
        self.url = f"jdbc:derby:memory:test{uuid4().hex};create=true"
        self.run("CREATE TABLE ledger (batch_name varchar(64) PRIMARY KEY)")

    def run(self, *statements):
        with closing(
            self._spark._jvm.java.sql.DriverManager.getConnection(self.url)
        ) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def table_names(self):
        tables_df = (
            JdbcTable(self.url, "sys.systables")
            .read(self._spark)
            .where("tabletype = 'T'")
        )
        return [name for (name,) in collect_sorted(tables_df, "lower(tablename)")]


@pytest.fixture
def database(spark):
    return Database(spark)


def test_read_is_partitioned_by_split_column(spark, database):
    database.run("CREATE TABLE numbers (id bigint)")
    table = JdbcTable(database.url, "numbers", split_column="id", connections=4)
    assert collect_sorted(table.read(spark)) == []

    table.write(spark.range(100).selectExpr("nullif(id, 0) AS id"), Batch.fresh())
    assert collect_sorted(table.read(spark)) == [
        (None,),
        *[(i,) for i in range(1, 100)],
    ]
    assert len(set(collect_sorted(table.read(spark), "spark_partition_id()"))) == 4


def test_read_with_overlapping_predicates_returns_each_row_once(spark, database):
    rows = [
        (None, "diner"),
        ("", None),
        ("a", "diner"),
        ("ab", "cafe"),
        ("ab", "cafe"),
        ("abc", "diner"),
    ]
    values = ", ".join(str(row).replace("None", "NULL") for row in rows)
    database.run("CREATE TABLE fans (client_id varchar(9), restaurant_id varchar(9))")
    database.run(f"INSERT INTO fans VALUES {values}")
    overlapping_predicates = [
        "MOD(LENGTH(client_id), 3) = 0",
        "MOD(LENGTH(client_id), 3) <= 1",
    ]
    jdbc_options = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    fans_df = JdbcTable(
        database.url, "fans", jdbc_options, predicates=overlapping_predicates
    ).read(spark)
    assert collect_sorted(fans_df, "*", "spark_partition_id()") == [
        (*row, partition) for row, partition in zip(rows, [2, 0, 1, 2, 2, 0])
    ]


def test_write_fails_without_creating_missing_table(spark, database):
    with pytest.raises(Exception, match="(?i)absent"):
        JdbcTable(database.url, "absent").write(spark.range(1), Batch.fresh())
    assert database.table_names() == ["ledger"]


def test_write_with_ledger_is_atomic_and_idempotent(spark, database):
    database.run("CREATE TABLE numbers (id bigint CHECK (id < 5))")
    table = JdbcTable(database.url, "numbers", ledger="ledger")
    with pytest.raises(Py4JJavaError, match="check constraint"):
        table.write(spark.range(6), Batch("job", 0))
    for _ in range(2):
        table.write(spark.range(3), Batch("job", 0))
    assert collect_sorted(table.read(spark)) == [(0,), (1,), (2,)]
    assert database.table_names() == ["ledger", "numbers"]


def test_advertise_accepts_campaigns_with_jdbc_numeric_types(spark, database, tmp_path):
    database.run(
        """CREATE TABLE campaigns (id int, name varchar(99), description varchar(99), start_time timestamp,
                                   end_time timestamp, point_lat decimal(9, 6), point_lon decimal(9, 6))""",
        "INSERT INTO campaigns VALUES (1, 'near', '', NULL, NULL, 48.105, 11.5), (2, 'far', '', NULL, NULL, 49, 11.5)",
    )
    ping_feed = TopicFeed(tmp_path / "pings")
    ads_table = ParquetTable(str(tmp_path / "ads"))
    ping_feed.send(100, make_ping("ann", 100, (48.1, 11.5)))
    advertise(
        spark,
        ping_feed,
        JdbcTable(database.url, "campaigns"),
        ads_table,
        str(tmp_path / "checkpoint"),
    ).drain()
    assert collect_sorted(
        ads_table.read(spark), "client_id", "adv_campaign_name", "distance"
    ) == [("ann", "near", 555)]
