"""Small, low-cardinality test tables in which ties, duplicates, cycles and boundary values are common.

All people, addresses, queries and malformed log lines are synthetic test data.
"""

import csv
import hashlib
import io
import json
import random
from datetime import datetime, timedelta

from assayhouse.plans import REPORT_TIME as NOW

ONE_MICROSECOND = timedelta(microseconds=1)
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
BOUNDARY_TIMESTAMPS = [
    NOW,
    datetime(2025, 1, 1),
    datetime(2024, 10, 1),
    NOW - timedelta(days=365),
    DST_GAP_TIMESTAMP,
]

NAMES = [
    "Ann",
    "ann",
    " Ann ",
    "Bo",
    "Éa",
    "éa",
    "",
    " ",
    'Cy "C", Jr',
    "Di\nDi",
    "NULL",
    "😀 Ed",
    "Ж" * 3000,
]
BAD_EMAILS = ["", " ", "a@b", "@x.io", "a@@x.io", "a@", "a@ Y.io@"]
BIRTH_DATES = [
    "1984-02-29",
    "1984-02-29",
    "1985-02-29",
    "1984-2-3",
    "0000-01-01",
    "1990-01-01\n",
    "",
]
AMOUNTS = ["0", "-0", "-0.01", "99.99", "100", "1000.00", "1e3", "٣", "5.123"]
DATASETS = [
    "silver.customers_clean",
    "Silver.customers_clean",
    *(f"d{number}" for number in range(14)),
]
ROLES = [f"role{number}" for number in range(8)]
USERS = list(range(1, 13))


def generate_edge_case_tables(seed):
    """Return a mapping from each input table name to a shuffled list of rows."""
    rng = _ValueSampler(seed)
    lines = _generate_log_lines(rng)
    tables = {
        "customer_files": _generate_customer_files(rng),
        "customer_feed": _generate_customer_feed(rng),
        "customers_raw": _generate_customers_raw(rng),
        "customers_clean": _generate_customers_clean(rng),
        "subject_requests": _generate_subject_requests(rng),
        "iam_principals": _generate_principals(rng),
        "dataset_catalog": _generate_catalog(rng),
        "dataset_runs": _generate_runs(rng),
        "access_grants": _generate_grants(rng),
        "audit_log": _generate_audit_log(rng),
        "log_lines": lines,
        "log_manifest": _generate_manifest(rng, lines),
        "log_seals": _generate_seals(lines),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


class _ValueSampler(random.Random):
    def one(self, *values):
        return self.choice(values)

    def maybe(self, value, null_rate=0.15):
        return None if self.random() < null_rate else value

    def some(self, factory, max_size=3):
        return self.maybe(
            [self.maybe(factory(), 0.1) for _ in range(self.randint(0, max_size))], 0.1
        )

    def time(self):
        days = timedelta(days=self.one(0, 0, 0, 0, -1, -3, -7, -30, 1))
        minutes = timedelta(minutes=self.one(0, 0, -5, -10, -15, -30, -60, 10, 30))
        return (
            self.choice(BOUNDARY_TIMESTAMPS)
            + days
            + minutes
            + self.one(0, 0, 0, 1, -1) * ONE_MICROSECOND
        )

    def good_email(self):
        local_part = "".join(self.choices("abé😀", k=self.randint(1, 3)))
        return self.one(str, str, str, str.upper, " {} ".format)(f"{local_part}@x.io")

    def email(self):
        return self.good_email() if self.random() < 0.8 else self.choice(BAD_EMAILS)

    def dataset(self):
        return self.choice(self.one(DATASETS[:3], [*DATASETS, "unlisted"]))


def _generate_customer_files(rng):
    def make_csv():
        header = rng.one(
            "name,email", "email,name", "x,email,name,y", "Name,email", "name"
        ).split(",")
        buffer = io.StringIO()
        line_ending = rng.one("\n", "\r\n")
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=rng.one(csv.QUOTE_ALL, csv.QUOTE_MINIMAL),
        )
        writer.writerow(header)
        for _ in range(rng.one(0, 3, 12)):
            record = [
                rng.email() if column == "email" else rng.choice(NAMES)
                for column in header
            ]
            writer.writerow(
                rng.one(record, record, record, record[:1], [*record, "# a\\"], [])
            )
        return rng.one("", "", "\ufeff", line_ending) + buffer.getvalue().removesuffix(
            rng.one("", line_ending)
        )

    contents = [
        None,
        "",
        "\ufeff",
        "\r\n\n",
        "email,name,email\nx@x.io,Ann,a@x.io\nb@x.io,Bo",
    ]
    contents += [make_csv() for _ in range(25)]
    return [
        (3 * index - 7, "landing/same.csv", rng.time(), text)
        for index, text in enumerate(contents)
    ]


def _generate_customer_feed(rng):
    def make_record(record_id):
        load_id = rng.one(-2, 3, 4, 7, 8, 20)
        is_clean = load_id in (3, 8)
        return (
            record_id * 10**14,
            load_id,
            rng.time(),
            rng.one("web", "Web", "app") if load_id != 4 else "web",
            rng.choice(NAMES[:6]) if is_clean else rng.maybe(rng.choice(NAMES)),
            rng.good_email() if is_clean else rng.maybe(rng.email()),
            rng.maybe(
                rng.one(
                    "000",
                    "n/a",
                    "",
                    f"+9 {rng.randrange(400)}",
                    f"9-{rng.randrange(400)}",
                ),
                0.3,
            ),
            rng.maybe(rng.choice(BIRTH_DATES)),
            rng.maybe(rng.one("de", "DE", "DE", "fr", f"x{load_id}"), 0.1),
            None if load_id == 7 else rng.one("10115", "10117", "10", "2"),
            None if load_id == 4 else rng.maybe(rng.choice(AMOUNTS)),
            rng.maybe(rng.one("true", "FALSE", "yes", "", "true ")),
            rng.maybe(rng.choice(BOUNDARY_TIMESTAMPS)),
        )

    return [make_record(record_id) for record_id in range(-20, 480)]


def _generate_customers_raw(rng):
    return [
        (
            2**40 + 3 * index,
            rng.maybe(rng.choice(NAMES)),
            rng.maybe(rng.email()),
            rng.maybe(rng.time()),
        )
        for index in range(150)
    ]


def _generate_customers_clean(rng):
    emails = sorted({rng.email().lower() for _ in range(45)})
    return [
        (
            5 * index + 1,
            rng.maybe(2**40 + index),
            rng.choice(NAMES).lower(),
            email,
            rng.maybe(rng.time()),
        )
        for index, email in enumerate(emails)
    ]


def _generate_subject_requests(rng):
    return [
        (
            case_id,
            rng.maybe(rng.email()),
            rng.one("export", "erase"),
            rng.time(),
            rng.maybe(rng.time(), 0.5),
            reason,
        )
        for case_id, reason in enumerate(
            rng.choices([None, "", "  ", "\t", "legal hold"], k=50)
        )
    ]


def _generate_principals(rng):
    users = [
        (user_id, f"user{user_id}", rng.one("person", "service"))
        for user_id in USERS[:-1]
    ]
    roles = [(100 + index, login, "role") for index, login in enumerate(ROLES)]
    return [
        (
            *principal,
            rng.maybe(rng.one("legal", "sales", "(unknown)")),
            rng.maybe(rng.one("eu", "us", "EU")),
            rng.some(lambda: rng.one(*ROLES, "user1", "gone"), 2),
            rng.maybe(rng.time(), 0.6),
        )
        for principal in users + roles
    ]


def _generate_catalog(rng):
    def make_classification():
        return rng.maybe(rng.one("pii", "pii", "PII", "public", "confidential"))

    def make_change():
        field = rng.maybe(rng.one("classification", "classification", "owner", "tags"))
        return (
            rng.maybe(rng.choice(BOUNDARY_TIMESTAMPS)),
            field,
            make_classification(),
            make_classification(),
            rng.maybe(NOW, 0.3),
        )

    return [
        (
            dataset,
            rng.one("bronze", "silver", "gold", "Gold"),
            make_classification(),
            rng.maybe(rng.one(True, True, False)),
            rng.maybe(rng.one(*USERS[-4:], 100)),
            rng.some(lambda: f"user{rng.choice(USERS)}"),
            rng.some(lambda: rng.one("legal", "sales", "(unknown)")),
            rng.one(None, "", " ", "consent"),
            rng.maybe(rng.one("eu", "us")),
            rng.one(None, "scc", "SCC", "pending", "adequacy"),
            rng.one(None, -1, 30, 365, 366, 2**31 - 1),
            rng.one(None, 0, -5, 7, 15, 60, 1440, 2**31 - 1),
            rng.some(lambda: rng.one(*DATASETS, "unlisted")),
            rng.some(lambda: rng.one("DQ-failed", "dq-failed", "", "é", "z")),
            rng.some(make_change, 4),
        )
        for dataset in DATASETS
    ]


def _generate_runs(rng):
    def make_schema_field():
        return rng.maybe(rng.one("a", "A", "b")), rng.maybe(rng.one("int", "string"))

    return [
        (
            run_id,
            rng.dataset().replace("d13", "d12"),
            rng.time(),
            rng.maybe(rng.time(), 0.05),
            rng.one(*["succeeded"] * 8, "failed", "running"),
            rng.maybe(
                rng.one(-1, 0, 499, 500, 1000, 1000, 1000, 1000, 2000, 2001), 0.05
            ),
            rng.maybe(rng.one(0, 0, 5, 6, 11), 0.05),
            rng.some(make_schema_field, 4),
        )
        for run_id in range(500)
    ]


def _generate_grants(rng):
    def make_review():
        return (
            rng.maybe(rng.time()),
            rng.maybe(rng.time()),
            rng.one(None, "revoke", "reauthorize", "Revoke"),
        )

    def make_date():
        return rng.maybe(
            NOW.date() - timedelta(days=rng.one(-1, 0, 1, 90, 91, 182)), 0.4
        )

    return [
        (
            grant_id,
            rng.one(*USERS, *USERS[:2], *range(100, 108)),
            rng.dataset(),
            rng.one(None, True, False),
            rng.one(
                rng.time(),
                rng.time(),
                datetime(2024, 11, 30),
                datetime(2024, 4, 8),
                datetime(2023, 1, 1),
            ),
            rng.maybe(rng.time(), 0.6),
            make_date(),
            make_date(),
            rng.some(lambda: rng.one("owner", "compliance", "Owner"), 4),
            rng.some(make_review),
        )
        for grant_id in range(160)
    ]


def _generate_audit_log(rng):
    def make_request(request_id):
        in_burst = rng.random() < 0.3
        event_time = (
            rng.choice(BOUNDARY_TIMESTAMPS) + timedelta(minutes=rng.one(-10, -5, 0, 5))
            if in_burst
            else rng.time()
        )
        user_id = (
            rng.one(1, 2) if in_burst else rng.maybe(rng.one(*USERS, 100, 101), 0.05)
        )
        if rng.random() < 0.1:
            event_time = datetime(2024, 7, rng.one(*range(1, 29), *[15] * 9))
            user_id = 3
        query_fragments = rng.choices(
            ["'", "'", " or a@b ", f"'{rng.email()}'", "\n", "$1\\"],
            k=rng.randint(0, 5),
        )
        return (
            request_id,
            event_time,
            event_time
            + rng.one(
                -ONE_MICROSECOND,
                timedelta(0),
                timedelta(seconds=1.5),
                timedelta(days=20),
            ),
            user_id,
            rng.maybe(rng.one(*ROLES[:5], "gone"), 0.8),
            rng.maybe(rng.dataset(), 0.1),
            (
                "login"
                if in_burst
                else rng.one(
                    "login", "read", "read", "export", "write", "admin", "Read"
                )
            ),
            rng.maybe(
                rng.one("allowed", "denied", "denied" if in_burst else "allowed"), 0.05
            ),
            rng.one(None, "", "10.0.0.1", "10.0.0.2", "2001:db8::1"),
            rng.one(None, 0, -3, 7, 10**12),
            rng.maybe("".join(query_fragments), 0.5),
            rng.one(None, None, "benign", "abuse"),
        )

    requests = [make_request(request_id) for request_id in range(-5, 1500)]
    return requests + rng.choices(requests, k=200) + [requests[0]] * 50


def _generate_log_lines(rng):
    def make_line(source):
        event_time = rng.time()
        action = rng.one("READ", "login", "")
        line_by_source = {
            "iam": json.dumps(
                {
                    "time": f"{event_time.isoformat()}+02:00",
                    "actor": {"user": "é"},
                    "event": action,
                }
            ),
            "database": f"{event_time:%Y-%m-%d %H:%M:%S}|ann||d1|{action}|10.0.0.1|d-1",
        }
        full_line = line_by_source.get(
            source, f"action=x ts=1710037800123 user=bo action={action} req=a=b"
        )
        return rng.maybe(
            rng.one(full_line, full_line, full_line, full_line[:25], ""), 0.1
        )

    sources = rng.choices(["iam", "database", "gateway", "legacy"], k=120)
    return [
        (line_id, source, rng.time(), make_line(source))
        for line_id, source in enumerate(sources, start=-3)
    ]


def _generate_manifest(rng, lines):
    def make_checksum(line):
        return hashlib.sha256(
            ((line or "") + rng.one(*[""] * 9, " ")).encode()
        ).hexdigest()

    entries = [
        (line_id, rng.time(), make_checksum(line))
        for line_id, _, _, line in lines
        if rng.random() < 0.9
    ]
    return [*entries, (9999, NOW, make_checksum("removed"))]


def _generate_seals(lines):
    """Generate seals for single-line hash chains (some valid) and for longer chains (all invalid)."""

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    seals = []
    for line_id, _, received_at, line in lines:
        if line_id in range(10, 20) or line_id == 70:
            day_digest = sha256_hex(
                sha256_hex(
                    sha256_hex(f"{line_id}" if line is None else f"{line_id}:{line}")
                )
            )
            seals.append(
                (
                    received_at.date(),
                    line_id,
                    1,
                    day_digest,
                    sha256_hex(day_digest * (line_id % 3 or 1)),
                )
            )
    seals += [
        (*seals[0][:3], "second", "second"),
        (NOW.date(), 9999, 1, "no lines", "no lines"),
    ]
    return [(seal_id, *seal) for seal_id, seal in enumerate(seals)]
