"""Small edge-case datasets for all tables. All values, addresses and errors are synthetic.

They include nulls in every nullable column, duplicate rows, ties, late events, fractional seconds,
pre-1970 timestamps, extreme IDs, and a hot key that holds about a third of the rows.
"""

import random
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shopstream.functions.time import DAY, HOUR
from shopstream.sources.archive import SCHEMAS, get_table_path
from tests.support.frames import make_arrow_table

# Midnight at UTC+8, when the click cap resets.
MIDNIGHT = int(datetime(2025, 3, 9, 16, tzinfo=UTC).timestamp())

_IDS = [7] * 6 + [0, 1, 9, 10, 12, 15, 33, 61, -5, 2**63 - 1, -(2**63)]
_PLACES = ["north", "north", "North", "north ", "", "süd"]
_ADDRESSES = ["192.0.2.1"] * 4 + ["192.0.2.2", "192.0.2.3", "2001:db8::1", ""]
_URLS = ["/"] * 5 + [
    "/a",
    "/b",
    "/a.css",
    "/a.css?v=1",
    "/a.CSS",
    "/a.js",
    "",
    "/～",
    "/😀",
]

_INVALID_NUMBERS = [
    "",
    " 7",
    "7 ",
    "7\n",
    "7.0",
    "1e3",
    "0x7",
    "+",
    "--7",
    "٧",
    '"7"',
    str(2**63),
]
_EDGE_CASE_NUMBERS = [
    "+7",
    "007",
    "-0",
    "0" * 30 + "7",
    str(2**31),
    "-1",
    "4102444799",
    "4102444800",
]
_EDGE_CASE_LOG_TIMES = [
    "29/02/2024:00:00:00",
    "29/02/2025:00:00:00",
    "31/04/2025:00:00:00",
    "9/03/2025:15:00:00",
    "09/13/2025:15:00:00",
    "09/03/2025:24:00:00",
    "09/03/2025:15:60:00",
    "09/03/2025:15:00:60",
    "09/03/2025:15:00:00.5",
    "31/12/1969:23:59:59",
    "01/01/1970:00:00:00",
    "01/01/2100:00:00:00",
]


class _RowGenerator(random.Random):
    def times(self, count: int, intervals: list[float]) -> list[float]:
        """Generate event times centered on ``MIDNIGHT``, with about 20% arriving late."""
        elapsed, times = 0.0, []
        for _ in range(count):
            elapsed += self.choice(intervals)
            delay = self.choice([0.5, 1, 2, 3, 4, 59, 61, 300, 661, 700])
            times.append(elapsed - delay * (self.random() < 0.2))
        return [MIDNIGHT - elapsed // 2 + time for time in times]

    def behavior(self, count: int) -> list[tuple]:
        behaviors = ["pv"] * 6 + ["cart", "cart", "buy", "buy", "fav", "PV", "pv "]
        intervals = [0, 0, 0.25, 1, 5, 5, 30, 60, 300, 900] * 20 + [
            1800,
            1801,
            5 * HOUR,
            DAY,
        ]
        return [
            (
                *self.choices(_IDS, k=2),
                self.choice([1, 1, 2, -3]),
                self.choice(behaviors),
                time,
            )
            for time in self.times(count, intervals)
        ]

    def access(self, count: int) -> list[tuple]:
        methods = ["GET"] * 8 + ["POST", "get"]
        urls = _URLS * 6 + [f"/p/{item}" for item in range(60)]
        return [
            (
                self.choice(_ADDRESSES),
                "-",
                self.choice(methods),
                self.choice(urls),
                time,
            )
            for time in self.times(count, [0, 0, 0.5, 1, 2, 5, 9] * 30 + [1800, 1801])
        ]

    def ad(self, count: int) -> list[tuple]:
        user_ad_pairs = (
            [(7, 7)] * 9 + [(9, 1)] * 7 + [(7, 1), (-5, 7), (10, 1), (2**63 - 1, 2)]
        )
        return [
            (
                *self.choice(user_ad_pairs),
                self.choice(_PLACES),
                self.choice(_PLACES),
                time,
            )
            for time in self.times(count, [0, 0, 0, 0.5, 1, 40])
        ]

    def marketing(self, count: int) -> list[tuple]:
        behaviors = ["Click", "DOWNLOAD", "INSTALL", "UNINSTALL"] * 2 + [
            "CLICK",
            "uninstall",
        ]
        devices = _IDS * 4 + list(range(100, 130))
        return [
            (self.choice(devices), self.choice(behaviors), self.choice(_PLACES), time)
            for time in self.times(count, [0, 0, 0.001, 0.4, 5, 60] * 20 + [3600])
        ]

    def login(self, count: int) -> list[tuple]:
        states = ["fail"] * 9 + ["success", "success", "FAIL"]
        return [
            (self.choice(_IDS), self.choice(_ADDRESSES), self.choice(states), time)
            for time in self.times(count, [0, 0, 0, 0.5, 1, 1, 2] * 9 + [60, 400])
        ]

    def order_and_receipt(self, count: int) -> tuple[list[tuple], list[tuple]]:
        orders, receipts = [], []
        for index, time in enumerate(
            self.times(count, [0, 0, 0.5, 1, 3, 5, 450, 899, 900])
        ):
            order = self.choice([7, index // 4, index // 4])
            event_type = self.choice(["create", "pay"] * 4 + ["refund", "Pay"])
            tx_id = self.choice(
                ["hot", "hot", "Hot", "", f"t{index}", f"t{index // 3}"]
            )
            orders.append(
                (order, event_type, "" if event_type == "create" else tx_id, time)
            )
            for _ in range(self.choice([0, 1, 1, 2])):
                delay = self.choice([*range(-6, 7), -5.5, 3.5, HOUR])
                receipts.append(
                    (tx_id, self.choice(["card", "wallet", ""]), time + delay)
                )
        return orders, receipts

    def archived(self, rows: list[tuple]) -> list[tuple]:
        """Inject nulls, pre-epoch timestamps and duplicates, then prepend ``seq``."""
        dirty_rows = [
            tuple(None if self.random() < 0.03 else value for value in row)
            for row in rows
        ]
        for index in self.sample(range(len(rows)), 6):
            dirty_rows[index] = (
                *rows[index][:-1],
                self.choice([-0.5, -1, -2.25, -HOUR]),
            )
        return self.numbered(dirty_rows)

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        duplicated = [
            row for row in rows for _ in range(self.choice([1] * 30 + [2, 2, 9]))
        ]
        return [
            (10 * index + self.randrange(10) - 50, *row)
            for index, row in enumerate(duplicated)
        ]

    def line(self, feed: str, row: tuple) -> str:
        """Serialize the row as a log line, randomly mutating about one line in eight."""
        fields = [*map(str, row[:-1]), str(int(row[-1]))]
        separator = ","
        fuzz_values = _INVALID_NUMBERS + _EDGE_CASE_NUMBERS
        field_index = self.randrange(len(fields))
        if feed == "access":
            time = datetime.fromtimestamp(int(row[-1]), UTC).strftime(
                "%d/%m/%Y:%H:%M:%S"
            )
            fields = [*row[:2], "-", time, "+0800", *row[2:4]]
            separator = " "
            fuzz_values = _EDGE_CASE_LOG_TIMES
            field_index = 3
        elif feed == "login" and field_index == 3:
            # A far-future timestamp would cause all subsequent logins to be dropped as late.
            fuzz_values = _INVALID_NUMBERS
        if self.random() < 0.08:
            fields[field_index] = self.choice(fuzz_values)
        elif self.random() < 0.05:
            fields = self.choice(
                [[], fields[:-1], [*fields, "extra", ""], ["", *fields]]
            )
        return separator.join(fields)

    def topic(self, count: int) -> list[tuple]:
        messages, offsets = [], dict.fromkeys(range(3), 0)
        for index, row in enumerate(self.behavior(count)):
            partition = self.choice([0, 0, 0, 1, 2])
            offsets[partition] += self.choice([1] * 20 + [2, 3, 63, 64, 200])
            line = self.line("behavior", row).encode()
            payload = self.choice([line] * 30 + [None, b"", line + b",\xff"])
            messages.append(
                (offsets[partition], partition, payload, MIDNIGHT + 100.001 * index)
            )
            if self.random() < 0.1:
                messages.append(self.choice(messages))
        return messages


def build_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Generate all test tables, with rows in arrival order."""
    generator = _RowGenerator(seed)
    orders, receipts = generator.order_and_receipt(300)
    rows_by_feed = {
        "behavior": generator.behavior(400),
        "access": generator.access(400),
        "ad": generator.ad(700),
        "login": generator.login(400),
        **dict(zip(["order", "receipt"], generator.order_and_receipt(300))),
        "Behavior": generator.behavior(3),
        "": generator.behavior(2),
    }
    lines = sorted(
        (index / len(rows), feed, generator.line(feed, row))
        for feed, rows in rows_by_feed.items()
        for index, row in enumerate(rows)
    )
    rows_by_table = {
        "behavior_events": generator.archived(generator.behavior(600)),
        "access_log": generator.archived(generator.access(600)),
        "ad_clicks": generator.archived(generator.ad(450)),
        "marketing_events": generator.archived(generator.marketing(300)),
        "logins": generator.archived(generator.login(500)),
        "order_events": generator.archived(orders),
        "receipts": generator.archived(receipts),
        "feed_lines": generator.numbered([line[1:] for line in lines]),
        "behavior_topic": generator.topic(400),
        "fraud_labels": [(7, True), (9, False), (10, True), (-5, None), (99, False)],
    }
    return {
        name: make_arrow_table(SCHEMAS[name], rows_by_table[name]) for name in SCHEMAS
    }


def deliveries(table: pa.Table, count: int) -> list[pa.Table]:
    """Split a table into ``count`` consecutive batches and randomize the row order within each."""
    batch_size = -(-len(table) // count)
    batches = [table.slice(index * batch_size, batch_size) for index in range(count)]
    return [
        batch.take(random.Random(0).sample(range(len(batch)), len(batch)))
        for batch in batches
    ]


def append_table_file(data_dir: str, table_name: str, batch: pa.Table) -> str:
    """Atomically add a Parquet file to a table's directory and return the directory path."""
    table_dir = Path(get_table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(batch, temp_file)
    temp_file.rename(table_dir / temp_file.name[1:])
    return str(table_dir)


def land(data_dir: Path, feed: str, *lines: str) -> str:
    """Append one feed's lines to ``feed_lines`` as a new file and return the table path."""
    first_seq = 100 * len(list(data_dir.glob("feed_lines.parquet/*")))
    rows = [(seq, feed, line) for seq, line in enumerate(lines, first_seq)]
    return append_table_file(
        str(data_dir), "feed_lines", make_arrow_table(SCHEMAS["feed_lines"], rows)
    )
