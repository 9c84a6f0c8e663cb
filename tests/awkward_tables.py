"""Edge-case input tables that are far dirtier than real data.

All data is synthetic, and much of it is deliberately malformed. The value pools are small so that
ties, duplicate keys and boundary dates all occur frequently.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests import builders as b

_IDENTIFIERS = [
    None,
    "",
    "None",
    "0000000000",
    "m1",
    "M1 ",
    *(f"M{n}" for n in range(160)),
]
_PATIENTS = [None, "", "None", "p-é", "p-😀", "p-ｚ", *(f"p{n}" for n in range(90))]
_NAMES = [
    None,
    "",
    "None",
    "O'Test",
    'Ann "A" Test',
    "A|B",
    "Line\nBreak",
    "Back\\slash",
    "Zoé",
    "Zoe\N{COMBINING ACUTE ACCENT}",
    "[Test]",
    "😀 Test",
    "ｚ Test",
]
_PHONES = [
    None,
    "",
    "0",
    "-",
    "none",
    "+628001",
    "8001,",
    "1,2,3",
    "８００１",
    "8001\n",
    "000 62",
]
_PHONES += [
    "+62-800-123-456",
    "0800 123456",
    "800123456/800654321 (aunt)",
    "000000000.",
]
_PHONES += [
    "9" * 40,
    *(f"{prefix}7{n}" for prefix in ("", "0", "62", "620") for n in range(30)),
]
_PHONES += [
    f"5{n}{sep}6{n}" for n in range(25) for sep in ("|", " , ", ";", " ", "\t", " \t")
]
_MALFORMED_JSON = [
    None,
    "",
    "{}",
    "null",
    "[]",
    '{"value":"80',
    '{"text":["x"]}',
    '{"value":"1"} x',
]
_SOURCES = [
    None,
    "",
    "urn:import:1",
    "https://north.example.org",
    "https://north.example.org:8443/fhir",
    "https://a.b.example.org/fhir",
    "https://north.example.org.example.net/fhir",
    "https://northXexample.org/",
    "http://north.example.org/fhir",
]
_CITIES = [
    None,
    "",
    "_",
    "NORTH_VALE",
    "north vale",
    " NORTH",
    "ÉLE_COAST",
    "élE_coast",
]
_BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-01",
    "15/01/2024",
    "2024-01-15T08:00",
    " 2024-01-15",
]
_BAD_DATES += [
    "2024-01-15\n",
    "0000-01-01",
    "24-01-15",
    "2024-001-15",
    "２０２４-01-15",
]
_AGES = [
    0,
    -3,
    12,
    27,
    27.5,
    "27.49",
    28,
    29,
    "30",
    "30.0",
    31,
    35,
    36,
    40,
    -0.5,
    None,
    "",
    "9 wk",
]
_AGES += ["1,5", "+30", " 30", "30.", ".5", True, {"low": 3}, [30]]
_TEMPLATES = ["tpl-anc"] * 4 + ["tpl-wide", "TPL-ANC"]
_LOCAL_TIMES = [
    "00:00:00",
    "06:30:00",
    "06:30:00.000001",
    "07:00:00",
    "23:59:59.999999",
]
_UTC_TIMES = [
    "00:00:00",
    "01:00:00",
    "01:00:00.000001",
    "16:59:59",
    "17:00:00",
    "23:30:00",
]


class _RowGenerator(random.Random):
    def mostly(
        self, default: object, alternatives: list, probability: float = 0.2
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def date_text(self, days: int) -> str | None:
        text = b.days_ago(days)
        return self.mostly(
            self.mostly(text, [text.replace("-0", "-")]), _BAD_DATES, 0.1
        )

    def instant(self, days: int) -> datetime:
        return b.utc(f"{b.days_ago(days)} {self.choice(_UTC_TIMES)}")

    def elements(self, serialize, pool: list) -> list | None:
        texts = serialize(*self.choices(pool, k=self.mostly(1, [0, 2, 3])))
        return self.mostly(
            [self.mostly(text, _MALFORMED_JSON, 0.1) for text in texts], [None], 0.04
        )

    def period_date(self) -> object:
        days = self.mostly(
            7 * self.randint(-2, 41) - 1, [0, 1, 2, 285, 286, 287, 400, 491]
        )
        return self.mostly(self.date_text(days), [20240115, {"start": b.DUE_LMP}], 0.04)

    def component(self) -> str | None:
        system = self.mostly(b.LOINC, [None, "urn:local", "HTTP://LOINC.ORG"], 0.1)
        texts = [
            b.component("8665-2", system, valueDateTime=self.period_date()),
            b.component(
                "11888-5",
                system,
                valueQuantity={"value": self.choice(_AGES), "unit": "w"},
            ),
            b.component("X1001-1", system, valueInteger=2),
        ]
        text = self.choice(texts)
        variants = [
            text.replace(",", " ,\n"),
            text.replace("-2", "\\u002d2"),
            text[:-1],
            None,
        ]
        return self.mostly(text, variants)

    def observation(self, index: int) -> dict:
        days_since_visit = self.mostly(self.randint(-1, 9), list(range(10, 120)), 0.5)
        values = [b.lmp(self.period_date()), b.age(self.choice(_AGES)), b.components()]
        values += [
            b.amount("X4000-0", self.randint(3, 52)),
            {"value_x": self.choice(_MALFORMED_JSON)},
        ]
        fields = {
            **self.choice(values),
            "observation_id": self.mostly(index, range(40), 0.1),
            "source": self.choice(_SOURCES),
            "patient_id": self.choice(_PATIENTS),
            "district": self.choice([None, "", "Hill", "HILL", "Vale "]),
            "city": self.choice(_CITIES),
            "last_visit_date": self.date_text(days_since_visit),
            "components": self.mostly(
                [self.component() for _ in range(self.randint(0, 2))], [None]
            ),
            "names": self.elements(b.named, _NAMES),
            "telecoms": self.elements(b.phoned, [*_PHONES, 71, 1.5, False]),
            "active": self.mostly("true", [None, None, "false", "True", ""]),
            "code_system": self.mostly(b.LOINC, [None, "urn:local"], 0.1),
            "last_updated": self.instant(
                days_since_visit - self.mostly(0, [-1, 1, 3, 7, 9])
            ),
        }
        return b.observation(self.choice(_IDENTIFIERS), **fields)

    def condition(self, index: int) -> dict:
        def make_codings(*codes: object) -> list[str]:
            return [
                b.compact({"system": "urn:x", "code": code, "display": "x"})
                for code in codes
            ]

        return b.condition(
            self.mostly(self.choice(_IDENTIFIERS), [None], 0.4),
            condition_id=self.mostly(index, [1, 2, 3], 0.1),
            codings=self.elements(
                make_codings, ["86569001", "234234234", 86569001, "86569001 ", None]
            ),
            telecoms=self.elements(b.phoned, _PHONES),
            last_updated=self.instant(
                self.choice([-1, 0, 1, 2, 5, 20, 285, 286, 287, 288, 300])
            ),
        )

    def ledger_row(self, _index: int) -> dict:
        day = b.days_ago(self.mostly(self.randint(0, 12), [30, 31, 45, 60, 61, 70]))
        return b.ledger_row(
            self.choice(_IDENTIFIERS),
            self.mostly(self.choice(_PHONES) or "", ["None", "1 2 3", " 1"], 0.05),
            f"{day} {self.choice(_LOCAL_TIMES)}",
            patient_id=self.choice(_PATIENTS),
            name=self.choice(_NAMES),
            template=self.choice(_TEMPLATES),
            status=self.choice(["sent", "sent", "failed", "NA", "Sent"]),
        )

    def reply(self, _index: int) -> dict:
        codes = [200, 422, 500, 500, -1, "422", 422.5, None, {"n": 1}]
        body = b.compact({"error": {"code": self.choice(codes)}})
        minutes = self.choice([0, 9.99, 10, 20, 30, 420, 1439]) + 1440 * self.randint(
            0, 3
        )
        return {
            "message_key": f"k{self.randint(0, 80)}",
            "attempt": self.choice([1, 1, 2, 2, 0, 3]),
            "to_number": self.choice(["629", "6210", ""]),
            "http_status": self.choice([200, 201, 399, 400, 500, 503, None]),
            "detail": self.mostly(
                body, [None, "", "<html>", body[:-1], f"[{body}]", body + "}"]
            ),
            "replied_at": b.utc("2024-01-10 10:00") + timedelta(minutes=minutes),
        }

    def log_entry(self) -> object:
        name = self.choice(_NAMES)
        day = b.days_ago(self.randint(0, 3))
        extras = [
            None,
            {},
            {"full_name": name},
            {"customer_name": name, "n": 1, "a/b": [1], "": True},
        ]
        entry = {
            "id": self.mostly(f"b{self.randint(0, 60)}", [None], 0.1),
            "send_at": self.mostly(f"{day}T23:00:00Z", _BAD_DATES),
            "message_template": self.mostly(
                {"id": self.choice(_TEMPLATES)}, [None, {}, "x", [1]]
            ),
            "contact_extra": self.mostly(
                {"customer_name": name, "next_visit_date": day}, extras, 0.4
            ),
        }
        return self.mostly(
            entry, [None, {}, 5, [], {**entry, "contact_extra": []}], 0.05
        )

    def response(self, _index: int) -> dict:
        body = b.compact(
            {"data": [self.log_entry() for _ in range(self.randint(0, 3))]}
        )
        malformed = [
            None,
            "<html>",
            "{}",
            '{"data":null}',
            '{"data":{"id":"b"}}',
            body[:-1],
            body + "]",
        ]
        return b.response(
            self.mostly(body, malformed), self.mostly(200, [201, 503], 0.1)
        )

    def report_row(self, index: int) -> dict:
        numbers = [
            None,
            "",
            "1",
            "2",
            "-3",
            "02",
            "II",
            "3 wk",
            "1.0",
            "9" * 18,
            "9" * 19,
            "1\n",
        ]
        return {
            "row_no": 2 * index,
            "reported_at": self.mostly(
                f"{b.days_ago(self.randint(0, 20))} 07:00:00", _BAD_DATES
            ),
            "server_name": self.choice([None, "", "north"]),
            "patient_id": self.choice(_PATIENTS),
            "name": self.choice(_NAMES),
            "district": self.choice([None, "", "Hill"]),
            "city": self.choice(_CITIES),
            "gestational_age": self.choice(numbers),
            "trimester": self.choice(numbers[:4]),
            "status": self.choice(
                [None, "", "200", "200", "200 ", "500", "422", "Not Executed"]
            ),
            "mode": self.mostly(None, ["Testing", "testing", ""]),
        }

    def trigger(self, index: int) -> dict:
        return {"trigger_id": index, "published_at": self.instant(self.randint(-2, 40))}

    def rows(
        self, make_row, count: int, version_key: tuple[str, ...] = ()
    ) -> list[dict]:
        """Generate rows plus 10% duplicates. Rows with the same ``version_key`` are identical."""
        records = [make_row(index) for index in range(count)]
        if version_key:
            records = list(
                {
                    tuple(row[name] for name in version_key): row for row in records
                }.values()
            )
        records += self.choices(records, k=count // 10)
        self.shuffle(records)
        return records


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    campaigns = [
        ("tpl-anc", None, None),
        ("tpl-wide", 60, 0),
        ("tpl-now", 0, 2),
        ("tpl-far", 1, 8),
    ]
    return {
        "observations": generator.rows(
            generator.observation, 900, ("observation_id", "last_updated")
        ),
        "conditions": generator.rows(
            generator.condition, 150, ("condition_id", "last_updated")
        ),
        "send_ledger": generator.rows(generator.ledger_row, 500),
        "send_attempts": generator.rows(generator.reply, 300),
        "gateway_log": [generator.response(index) for index in range(120)],
        "report_sheet": [generator.report_row(index) for index in range(300)],
        "run_triggers": generator.rows(generator.trigger, 30),
        "campaigns": [
            {
                "template_id": name,
                "channel_id": "chn",
                "lookback_weeks": weeks,
                "lead_days": lead,
            }
            for name, weeks, lead in campaigns
        ],
    }
