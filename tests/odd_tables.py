"""Small edge-case input tables with nulls, ties, duplicates, hot keys and malformed text.

All data is synthetic, and the malformed values are intentional. Values are drawn from small
pools so that they collide often and fall exactly on window boundaries.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import parse_utc

EMAILS = [
    *["hot@mail.example"] * 8,
    *(f"p{i}@mail.example" for i in range(14)),
    " Hot@Mail.example ",
    "p1@mail.exampl",
    "pé@mail.example",
    "p🙂@mail.example",
    "a@b@c.example",
    "x@y.",
    "none@none.example",
    "",
    " ",
    None,
]
NAMES = ["Ada", "ada", 'say "hi"', "a\nb", "", None]
PHONES = ["+9991234567", "999 123-4567", "+99900000000", "+", None]
DATES = ["2025-03-22", " 2025-03-22T23:59Z", "2025-02-30", "2025-3-2"]
SOURCES = ["search", "search", " Search", "video", "mail", "start", "a%20b", "", None]

# Maps each question ref to (titles, answer type, candidate values).
QUESTIONS = {
    "q01_who": (["Your name", "Who are you?"], "text", NAMES),
    "q02_mail": (["EMAIL"], "email", EMAILS),
    "q03_tel": (["Phone"], "phone_number", PHONES),
    "q04_papers": (["Citizen?", "Resident?"], "boolean", [True, False, None]),
    "q05_land": (["Country"], "choice", ["Norland", " norland", "Süd", "", None]),
    "q06_land_text": (["Other country"], "text", ["Elsewhere", None]),
    "q07_area": (["Region"], "choice", ["North", None]),
    "q08_district": (["State"], "choice", ["Hill", "", None]),
    "q09_shire": (["Territory"], "choice", ["Lake", None]),
    "q10_town": (
        ["Capacity"],
        "text",
        ["old  TOWN-by-sea", " élan", "", *"abcdefghijkl"],
    ),
    "q12_stage": (["Education"], "choice", ["Early", "Late", ""]),
    "q13_work": (["Employment"], "choice", ["Full-time", "Full time", "Student", None]),
    "q14_earnings": (["Income"], "choice", ["Low", "High", None]),
    "q15_budget": (
        ["Funding"],
        "number",
        [250, 249.99, 500, 900, 3000, 1e7, 0, -1, "ask", None],
    ),
    "q16_told": (["Referred?"], "boolean", [True, False, "yes"]),
    "q17_told_by": (["Referrer's email"], "email", EMAILS),
    "q18_heard": (["utm_source"], "choice", ["Search", "search ", "Friend", ""]),
    "q19_topics": (
        ["Topics. Any", "", None],
        "choices",
        [["a", "a", None], [""], [], None],
    ),
    "q21_start": (["Start"], "date", DATES),
    "q22_hours": (["Hours", "hours"], "number", [1, 5, 0.0001, 40, 2e23]),
    "x-new": ([], "url", ["https://site.example"]),
    None: (["Name"], "text", ["no ref"]),
}
RUN_DATES = [date(2025, 11, day) for day in (1, 2, 3, 5)]


class _RowGenerator(random.Random):
    def maybe(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def without_some(self, fields: dict) -> dict:
        return {
            key: self.maybe(fields[key], 0.97) for key in fields if self.random() < 0.95
        }

    def with_repeats(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8)

    def landing_id(self):
        return self.choice([None, "", "bot", "bot", *[f"L{self.randrange(150)}"] * 12])

    def instant(self):
        days = self.randrange(45)
        minutes = self.choice([0, 0, 0, 30, 61, 1439])
        return parse_utc("2025-06-01") + timedelta(days=days, minutes=minutes)

    def time_text(self, timestamp, fmt: str = "%Y-%m-%dT%H:%M:%SZ"):
        edge_cases = [
            None,
            "",
            "soon",
            "2025-02-30T10:00:00Z",
            "2025-06-01T10:00:00.5Z",
        ]
        return self.choice(edge_cases + [timestamp.strftime(fmt)] * 25)

    def asked(self):
        refs = [ref for ref in QUESTIONS if self.random() < 0.7] + self.sample(
            list(QUESTIONS), 1
        )
        for ref in refs:
            _, answer_type, values = QUESTIONS[ref]
            yield self.maybe(
                f"{ref}-{self.randrange(3)}"
            ), ref, answer_type, self.choice(values)

    def answer_objects(self) -> list:
        answers = []
        for question_id, ref, answer_type, value in self.asked():
            if answer_type == "choice":
                value = {self.choice(["label", "label", "other"]): value}
            if answer_type == "choices":
                value = {"labels": value, "other": self.maybe("own", 0.3)}
            answers.append(
                {
                    "field": {"id": question_id, "ref": ref},
                    "type": answer_type,
                    answer_type: value,
                }
            )
        return answers + self.choice(
            [[]] * 10 + [[None], [7, '{"type": "text"}', [{}]], [{}]]
        )

    def answers_text(self):
        answers = self.answer_objects()
        text = json.dumps(
            answers, ensure_ascii=self.random() < 0.5, indent=self.maybe(1, 0.1)
        )
        csv_escaped = text.replace('"', '""')
        edge_cases = [
            None,
            " ",
            "[]",
            "7",
            text[:-9],
            text + " x",
            json.dumps(answers[0]),
        ]
        return self.choice(
            [*edge_cases, csv_escaped, f'"{csv_escaped}"', f'"{text}"', *[text] * 25]
        )

    def metadata(self) -> dict:
        query_params = [
            f"utm_source={(self.choice(SOURCES) or '').strip()}",
            "utm_medium",
            "",
            "=x",
        ]
        query_params += [
            "utm_source=second",
            "form-source=blog",
            "UTM_CAMPAIGN=no",
            "utm_campaign=a=b",
        ]
        query = "&".join(self.sample(query_params, 4))
        query += self.choice([""] * 8 + ["#utm_medium=no", "%", "|"])
        host = self.choice(
            ["Forms.example", "my_site.example:8080", "me@forms.example"]
        )
        return self.without_some(
            {
                "user_agent": self.choice(["it's None", 'a "True" one', "plain"]),
                "platform": self.choice(["mobile", "other", ""]),
                "referer": self.choice(
                    [f"https://{host}/f?{query}"] * 9 + ["/f?utm_source=rel"]
                ),
                "network_id": self.choice(["hot", "hot", "hot", "n1", "", None]),
                "browser": self.maybe("touch"),
                "embedded": self.choice([True, False, "no"]),
            }
        )

    def bronze_response(self) -> tuple:
        metadata = self.metadata()
        serialized_metadata = [repr(metadata), json.dumps(metadata)]
        early_timestamp = parse_utc("2025-06-02") + timedelta(
            minutes=30 * self.randrange(40)
        )
        submitted_at = self.choice(
            [
                self.instant(),
                early_timestamp + timedelta(seconds=self.choice([0, 0, 1])),
            ]
        )
        return (
            self.landing_id(),
            self.time_text(
                submitted_at - timedelta(seconds=self.choice([-5, 0, 60, 61, 300]))
            ),
            self.time_text(submitted_at),
            self.time_text(self.instant(), "%Y-%m-%d %H:%M:%S"),
            self.choice(serialized_metadata * 8 + [None, "[]", repr(metadata)[:-3]]),
            self.answers_text(),
        )

    def bronze_questions(self):
        options = [
            {"id": "c1", "label": "Full-time"},
            {"label": "Norland"},
            {"ref": "r"},
            None,
        ]
        properties = [
            json.dumps({"description": "Pick", "choices": options}),
            "[]",
            '{"cho',
            None,
        ]
        for ref, (titles, answer_type, _) in QUESTIONS.items():
            for index, title in enumerate(titles * 2):
                required = (
                    "True"
                    if ref in ("q01_who", "q02_mail")
                    else self.maybe("True", 0.4)
                )
                question_id = self.maybe(f"{ref}-{index}")
                yield question_id, title, ref, self.choice(
                    properties
                ), required, answer_type

    def silver_answers(self):
        edge_case_numbers = [" 2.5e2 ", "NaN", "1e999", "5d", ".5"]
        landing_id = self.landing_id()
        for question_id, ref, answer_type, value in self.asked():
            text = (
                value if value is None or isinstance(value, str) else json.dumps(value)
            )
            if answer_type == "number":
                text = self.choice([text] * 20 + edge_case_numbers)
            yield landing_id, question_id, ref, self.maybe(answer_type, 0.98), text

    def silver_submission(self) -> tuple:
        submitted_at = self.instant() + timedelta(
            microseconds=self.choice([0, 0, 0, 500_000])
        )
        offset_times = [
            submitted_at + timedelta(hours=self.choice([-1, 0, 0.0001, 60]))
            for _ in range(2)
        ]
        timestamps = map(self.maybe, (offset_times[0], submitted_at, offset_times[1]))
        return self.landing_id(), *timestamps, *(self.choice(SOURCES) for _ in range(4))

    def reply(self, payload: dict) -> tuple:
        body = json.dumps(self.without_some(payload))
        failures = [
            (429, body),
            (500, "<html>"),
            (200, None),
            (200, body[:-1]),
            (200, f"[{body}]"),
        ]
        return self.choice(failures + [(200, body)] * 20)

    def request(self) -> tuple:
        run_date = self.choice(RUN_DATES)
        fetched_at = parse_utc(f"{run_date}T05:30") + timedelta(hours=self.randrange(2))
        return self.choice(["F1", "F1", "F2", "007"]), run_date, fetched_at

    def item(self, run_date: date):
        submitted_at = parse_utc(str(run_date)) - timedelta(
            hours=self.choice([0, 1, 1, 2, 2, 24, 25])
        )
        item = {
            "landing_id": self.landing_id(),
            "landed_at": self.time_text(submitted_at),
            "submitted_at": self.time_text(submitted_at),
            "metadata": self.choice(
                [self.metadata()] * 30 + ['{"referer": "in a string"}', 5]
            ),
            "answers": self.answer_objects(),
        }
        return self.choice([self.without_some(item)] * 40 + [None, 3])

    def page(self, page_id: int) -> tuple:
        form_id, run_date, fetched_at = self.request()
        items = [self.item(run_date) for _ in range(self.randrange(7))]
        payload = {"total_items": self.choice([0, 4, 4.0, 9, 9.5, "9"]), "items": items}
        return (
            page_id,
            form_id,
            run_date,
            self.randint(1, 2),
            fetched_at,
            *self.reply(payload),
        )

    def field(self, ref, depth: int = 0) -> dict:
        titles, answer_type, _ = QUESTIONS[ref]
        nested_fields = (
            [self.field(ref, depth + 1) for _ in range(2)]
            if depth < 5 and not titles
            else []
        )
        return self.without_some(
            {
                "id": f"{ref}-0",
                "title": self.choice(titles * 6 + ["Reworded", "REWORDED"]),
                "ref": ref,
                "type": answer_type,
                "properties": {"fields": nested_fields[: self.randint(1, 2)]},
                "validations": {"required": self.choice([True] * 8 + [False, "true"])},
            }
        )

    def definition(self, fetch_id: int) -> tuple:
        fields = [
            self.field(ref) for ref in [*QUESTIONS, "q01_who"] if self.random() < 0.9
        ]
        return fetch_id, *self.request(), *self.reply({"id": "form", "fields": fields})

    def booking_changes(self, booking_id: int):
        booked_at = self.instant()
        for hours, status in enumerate(
            ["booked", self.choice(["attended", "cancelled"])]
        ):
            updated_at = booked_at + timedelta(hours=hours)
            yield booking_id, self.choice(
                EMAILS
            ), booked_at, booked_at, status, updated_at

    def ad_report(self, index: int) -> tuple:
        day = date(2025, 6, 1) + timedelta(days=self.randrange(10))
        tags = self.choice(SOURCES), self.choice(SOURCES)
        metrics = self.randrange(100), self.maybe(3), self.maybe(Decimal("12.34"))
        return (
            self.randrange(3),
            day,
            *tags,
            *metrics,
            parse_utc("2025-07-01") + timedelta(hours=index),
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Return the generated rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    tables_allowing_duplicates = {
        "bronze_responses": [generator.bronze_response() for _ in range(200)],
        "bronze_questions": list(generator.bronze_questions()),
        "form_answers": [row for _ in range(220) for row in generator.silver_answers()],
        "form_submissions": [generator.silver_submission() for _ in range(350)],
        "call_bookings": [
            row
            for booking_id in range(70)
            for row in generator.booking_changes(booking_id)
        ],
        "ad_spend": [generator.ad_report(index) for index in range(50)],
    }
    return {
        "response_pages": [generator.page(page_id) for page_id in range(50)],
        "form_definitions": [generator.definition(fetch_id) for fetch_id in range(20)],
        **{
            name: generator.with_repeats(rows)
            for name, rows in tables_allowing_duplicates.items()
        },
    }
