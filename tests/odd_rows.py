"""Random tables of synthetic edge-case rows.

Values have low cardinality, so ties, duplicates and chains of linked records are common. Keys are skewed:
one claim id, one member and one provider each account for about a third of the claim rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.samples import (
    batch_claim,
    day,
    diagnosis,
    event,
    raw_line,
    member,
    location,
    provider,
    review,
)

CLAIM_IDS = [f"C{number}" for number in range(500)] + ["c1", "C1 ", "Ç", "𝒳", "￮"]
MEMBERS = [f"M{number:03d}" for number in range(40)] + ["m1", "M-2", " M003 "]
PROVIDERS = [f"P{number:02d}" for number in range(25)] + ["p1", "P02 "]
DIAGNOSES = ["A10", "a10", " A10 ", "B20.5", "C30.1A", "U07", "Z99", ""]
PROCEDURE_CODES = ["1", "2", "3", " 1", "x", "X", ""]
BIRTH_DATES = [datetime(year, 12, 31, 23) for year in (1905, 1969, 1990)]
ARRIVAL_DAYS = [1, 60, 92, 93, 182, 183, 275, 360]


class EdgeCaseGenerator(random.Random):
    def mostly(self, common_values: list, *edge_cases):
        """Return a random common value or, 6% of the time, None or one of the edge cases."""
        return (
            self.choice([None, *edge_cases])
            if self.random() < 0.06
            else self.choice(common_values)
        )

    def skewed_id(self, ids: list[str]) -> str | None:
        return ids[0] if self.random() < 1 / 3 else self.mostly(ids, "")

    def date(self, *days: int) -> str | None:
        return self.mostly(
            [f"{day(number):%Y-%m-%d}" for number in days],
            "2024-02-30",
            " 1969-12-31 ",
            "",
        )

    def instant(self) -> str | None:
        timestamp = day(self.choice([1, 4, 7, 8, 300, 330])) + timedelta(
            microseconds=self.choice([0, 0, 1, -1])
        )
        variants = [
            str(timestamp),
            f"{timestamp.isoformat()}Z",
            f"{timestamp.isoformat()}+05:30",
            None,
        ]
        return self.mostly(variants, "soon", "1969-12-31 23:59:59.5")

    def codes(self, codes: list[str]) -> str | None:
        return self.mostly([";".join(self.choices(codes, k=self.randint(1, 4)))])

    def status(self) -> str | None:
        return self.mostly(
            ["Paid", "PAID", "approved", "Rejected", "Pending", "Submitted"],
            " Paid",
            " ",
            "",
        )

    def batch_claim(self) -> dict:
        return batch_claim(
            self.skewed_id(CLAIM_IDS),
            self.choice(ARRIVAL_DAYS),
            member_id=self.skewed_id(MEMBERS),
            provider_id=self.skewed_id(PROVIDERS),
            claim_date=self.date(5, 35, 36, 100, 250, 306),
            service_date=self.date(-40, 4, 5),
            amount=self.mostly(
                ["0", "9.995", "10", "10", "1000", "5000.01"],
                "$1,200",
                "-1",
                "1e5",
                "n/a",
            ),
            status=self.status(),
            icd10_codes=self.codes(DIAGNOSES),
            cpt_codes=self.codes(PROCEDURE_CODES),
            notes=self.choice([None, "", " ", '"a", b\\', "two\nlines", "#é"]),
            ingest_timestamp=self.instant(),
            source_file=self.choice(["a.csv", "b 100%.csv"]),
        )

    def event(self) -> dict:
        payload = event(
            self.skewed_id(CLAIM_IDS),
            MemberID=self.skewed_id(MEMBERS),
            ProviderID=self.skewed_id(PROVIDERS),
            ClaimDate=self.date(5, 35, 36, 100, 250, 306),
            Amount=self.mostly([0, 9.995, 10, 10, 1000.01, 5000], "10", -0.004, 1e5),
            Status=self.status(),
            ICD10Codes=self.codes(DIAGNOSES),
            CPTCodes=self.mostly([self.codes(PROCEDURE_CODES)], 1, True, [1, "2"]),
            EventTimestamp=self.instant(),
        )["raw_json"]
        return raw_line(
            self.mostly([payload], payload[:-1], "[]", "{}", f" {payload} ") or "",
            self.choice(ARRIVAL_DAYS),
        )

    def member(self) -> dict:
        return member(
            self.skewed_id(MEMBERS),
            self.choice(ARRIVAL_DAYS[::2]),
            name=self.mostly(
                ["Ann Lee", "ANN LÉE", "Anne Leo", "Bo", "Al", "Cyril Doe", "Dee Ray"],
                " ",
            ),
            dob=self.mostly(BIRTH_DATES, datetime(1500, 1, 1)),
            gender=self.mostly(["F", "m "], "x"),
            region=self.choice(["East", " East", "EAST", None]),
            plan_type=self.choice(["PPO", "ppo", "", None]),
            effective_date=self.mostly(
                [day(-400), day(5), day(100)], datetime(2099, 1, 1)
            ),
            email=self.mostly(
                [None, f"User{self.randrange(40)}@example.com"],
                "",
                "@",
                "é@example.com",
            ),
            is_active=self.choice([True, False, None]),
            last_updated=self.mostly(
                [day(-400), day(5), day(35) + timedelta(hours=1), day(200)]
            ),
        )

    def provider(self) -> dict:
        addresses = [f"{self.randrange(90)} Road", f" {self.randrange(90)} ROAD"]
        return provider(
            self.mostly(PROVIDERS, ""),
            self.choice(ARRIVAL_DAYS[::3]),
            Name=self.mostly(["A", "b"]),
            Specialties=self.mostly(
                [["Eye"], ["eye", "Ear"], [None, "Ear"]], [], "Eye"
            ),
            Locations=[
                self.mostly([location(self.mostly(addresses))])
                for _ in range(self.randrange(3))
            ],
            IsActive=self.mostly([True, False], "Y"),
            TIN=self.mostly([None, f"{self.randrange(90):09d}"], 123456789, "12"),
            LastVerified=self.date(1, 2),
        )

    def tables(self) -> dict[str, list[dict]]:
        return {
            "claims_batch": [self.batch_claim() for _ in range(1500)],
            "claims_stream": [self.event() for _ in range(900)],
            "members": [self.member() for _ in range(250)],
            "providers": [self.provider() for _ in range(90)],
            "diagnosis_ref": [
                diagnosis(
                    self.mostly(DIAGNOSES[:-2]),
                    self.mostly(["a", " B", "é, ß"], " "),
                    arrival_day,
                )
                for arrival_day in self.choices(ARRIVAL_DAYS, k=40)
            ],
            "fraud_reviews": [
                review(
                    claim_id, self.mostly([True, False, False]), self.choice([100, 300])
                )
                for claim_id in self.choices(CLAIM_IDS, k=200)
            ],
        }
