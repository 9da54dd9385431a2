"""A small synthetic dataset that is far dirtier than real data. All names and corrupted values are made up for the tests."""

import math
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from random import Random

NAN, INF = math.nan, math.inf

EDGE_CASE_NUMBERS = [
    " 91.5\t",
    "+9.2E1",
    ".5e2",
    "93.",
    "091",
    "91\n",
    "1800.25",
    "0",
    "-1",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "1:31.5",
    "91,5",
    "91.5d",
    "0x1p6",
    "NaN",
    "inf",
    "1e999",
    "９１",
    "91\x01",
    "\xa091",
]
NUMBER_STRINGS = [*EDGE_CASE_NUMBERS, *INVALID_NUMBERS, "9 1", "9" * 400]
COMPOUNDS = ["A2", "A3", "A4", "I", "W"]
EDGE_CASE_COMPOUNDS = [None, "", "a3", "A3 ", "UNK", "A7"]
LOCATIONS = [
    "velmora marina",
    " São Quirelo",
    "SÃO QUIRELO",
    'A/B, "C" 100%',
    "x=1:\\y",
    "🏁 Ring",
    "",
    None,
    None,
]
LIKE_PATTERNS = [
    "%Marina%",
    "_são%",
    "SÃO%",
    "%100%",
    "%\\_",
    "_ Ring",
    "🏁%",
    "%",
    "",
    None,
    "%a%a%a",
    ".*",
    "[v]%",
]
NAMES = [
    "Doe, Jo",
    'Al "Ace" Roe',
    " padded ",
    "two\nlines",
    "cr\rlf\r\n",
    "a\rb",
    "back\\slash\\",
    '"',
    "Zoë 🏎",
    "",
]
NAMES += ['nul after "\0']
DRIVER_CODES = ["ZOR", "ZOR", "zor", "ABE", "ÉLA", "🏎", "￮", "", None]
DRIVER_IDS = [-5, 0, *range(1, 11), 2**62 + 1]
RACE_IDS = [-3, *range(1, 19), 2**53 + 1]
UNKNOWN_DRIVER, UNKNOWN_RACE = 10, 9
START_TIME = datetime(2020, 3, 8, 6, tzinfo=UTC)


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Only the tables' key constraints are guaranteed to hold."""
    generator = _DatasetGenerator(seed)
    generator.drivers()
    generator.requests()
    for race_id in RACE_IDS:
        driver_ids = generator.random.sample(
            DRIVER_IDS, generator.pick(1, 2, 7, 9, 12, 12)
        )
        generator.race(race_id)
        generator.entries(race_id, driver_ids)
        generator.phases(race_id)
        if race_id % 7:
            generator.laps(race_id, driver_ids)
        if race_id % 3 == 1:
            for driver_id in [*driver_ids, 88]:
                generator.messages(race_id, driver_id)
                generator.plans(race_id, driver_id)
    generator.amendments()
    for rows in generator.tables.values():
        generator.random.shuffle(rows)
    return dict(generator.tables)


class _DatasetGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.tables = defaultdict(list)

    def add(self, table_name: str, copies: int = 1, **row) -> None:
        self.tables[table_name] += [row] * copies

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *alternatives, rate: float = 0.1):
        return self.pick(*alternatives) if self.random.random() < rate else default

    def drivers(self) -> None:
        for i, driver_id in enumerate(DRIVER_IDS):
            if driver_id != UNKNOWN_DRIVER:
                self.add(
                    "drivers",
                    id=driver_id,
                    initials=DRIVER_CODES[i % len(DRIVER_CODES)],
                    name=dict(enumerate(NAMES)).get(i),
                )
        for season in (2016, 2018, 2019):
            for driver_id in self.random.sample([*DRIVER_IDS, 99], 8):
                counts = {
                    "accidents": self.pick(0, 1, None),
                    "failures": self.pick(0, 1, -1),
                }
                self.add("retirements", season=season, driver_id=driver_id, **counts)

    def requests(self) -> None:
        for i in range(70):
            self.add(
                "race_requests",
                request_id=i,
                season=self.pick(2017, 2018, 2019, 2019, 2020, 1999, None),
                location_like=LIKE_PATTERNS[i % len(LIKE_PATTERNS)],
                driver_code=self.pick(*DRIVER_CODES, "QQQ"),
            )

    def race(self, race_id: int) -> None:
        self.add(
            "races",
            copies=int(race_id != UNKNOWN_RACE),
            id=race_id,
            date=self.pick(
                "2019-03-01", "2019-03-01", "2019-03-01 14:00", "2018-11-30", "", None
            ),
            season=self.pick(2017, 2018, 2018, 2019, 2019, 2020, None),
            location=self.mostly("Velmora Marina", *LOCATIONS, rate=0.6),
            availablecompounds=self.pick("A2,A3,A4,I,W", " A3 , A4,,I", "", None),
            nolaps=self.pick(30, None),
            nolapsplanned=self.pick(30, 30, 12, 0, None),
            tracklength=self.mostly(5000.5, None, NAN, INF, 0.0, rate=0.3),
        )

    def entries(self, race_id: int, driver_ids: list[int]) -> None:
        for position, driver_id in enumerate([*driver_ids, 77], 1):
            self.add(
                "starterfields",
                copies=self.mostly(1, 0),
                race_id=race_id,
                driver_id=driver_id,
                team=self.pick("Red", "Red", "red", "Blue", "", None),
                enginemanufacturer=self.pick("Korvath", "Ulmeric", None),
                gridposition=self.mostly(position, 0, -1, 1, None, rate=0.3),
                status=self.pick("F", "F", "F", "DNF", "DQ", "f", None),
                resultposition=self.pick(1, 2, 3, 4, 5, 0, None),
                completedlaps=self.pick(30, 0, -1, None),
            )
            lap_times = {
                f"q{n}laptime": self.pick(85.0, 85.5, 86.25, 87.0, None, 0.0, NAN, INF)
                for n in "123"
            }
            qualifying_driver_id = self.mostly(driver_id, None, driver_ids[0], rate=0.2)
            self.add(
                "qualifyings",
                race_id=race_id,
                position=position,
                driver_id=qualifying_driver_id,
                **lap_times,
            )

    def phases(self, race_id: int) -> None:
        for _ in range(self.pick(0, 1, 3, 7)):
            start_lap = self.random.randrange(25)
            start_time = self.random.randrange(20) * 45.0
            self.add(
                "fcyphases",
                id=len(self.tables["fcyphases"]),
                race_id=self.mostly(race_id, None, 999),
                startracetime=self.mostly(
                    start_time, None, NAN, -INF, -5.0, 100.0625, rate=0.2
                ),
                endracetime=self.mostly(
                    start_time + self.pick(45, 90, 200),
                    None,
                    NAN,
                    INF,
                    start_time,
                    1.0,
                    1e30,
                    rate=0.2,
                ),
                startlap=self.mostly(start_lap, None),
                endlap=self.mostly(start_lap + self.pick(0, 2), None, 0, 2**62),
                type=self.pick("SC", "SC", "VSC", "VSC", "sc", "", None),
            )

    def laps(self, race_id: int, driver_ids: list[int]) -> None:
        tyres = {driver_id: (self.pick(*COMPOUNDS), 0) for driver_id in driver_ids}
        position_step, running_order = self.pick(1, 1, 1, 37, 10**12), driver_ids
        for lapno in range(31):
            jittered_ranks = {
                driver_id: rank + self.random.gauss(0, 0.8)
                for rank, driver_id in enumerate(running_order)
            }
            running_order = sorted(running_order, key=jittered_ranks.get)
            for rank, driver_id in enumerate(
                running_order + self.mostly([], running_order[:1], running_order[-1:])
            ):
                compound, tyre_change_lap = tyres[driver_id]
                lap_time = (
                    90
                    + (lapno - tyre_change_lap) * 0.125
                    + self.pick(0, 0, 0.25, 0.5, 0.013, 3, 3.125)
                )
                pit_duration = self.mostly(
                    None, 21.5, 22.0, 24.25, 300.0, 0.0, -1.0, NAN, rate=0.12
                )
                if pit_duration and pit_duration > 0:
                    tyres[driver_id] = (self.pick(*COMPOUNDS), lapno)
                self.add(
                    "laps",
                    copies=self.mostly(1, 0, rate=0.02),
                    race_id=race_id,
                    lapno=lapno,
                    position=1 + rank * position_step,
                    driver_id=self.mostly(driver_id, None, 404, rate=0.02),
                    laptime=self.mostly(str(lap_time), *NUMBER_STRINGS, rate=0.06),
                    racetime=self.mostly(str(91.0 * lapno), *NUMBER_STRINGS),
                    interval=self.mostly(
                        0.5, 0.0, 1.0, 1.001, -0.1, NAN, None, rate=0.3
                    ),
                    compound=self.mostly(compound, *EDGE_CASE_COMPOUNDS, rate=0.02),
                    tireage=self.mostly(
                        str(lapno - tyre_change_lap), *NUMBER_STRINGS, "2.5", rate=0.02
                    ),
                    pitstopduration=pit_duration,
                    nextcompound=self.pick("A3", "", None) if pit_duration else None,
                )

    def messages(self, race_id: int, driver_id: int) -> None:
        crossed_at = START_TIME
        for lapno in range(self.pick(-1, 0, 0, 1, 1), self.pick(1, 5, 13, 13, 13)):
            crossed_at += timedelta(seconds=self.mostly(90, 300, 300.000001, 30))
            for _ in range(self.mostly(1, 0, 2, 2, 3)):
                self.add(
                    "lap_feed",
                    copies=self.mostly(1, 2, 3),
                    msg_id=len(self.tables["lap_feed"]),
                    race_id=self.mostly(race_id, None, rate=0.01),
                    driver_id=self.mostly(driver_id, None, rate=0.01),
                    lapno=self.mostly(lapno, None, rate=0.01),
                    laptime_ms=self.mostly(
                        self.pick(90_000, 90_250, 93_000), None, 0, -5, rate=0.03
                    ),
                    compound=self.mostly("A3", "A4", "I", "W", *EDGE_CASE_COMPOUNDS),
                    pitstopduration=self.mostly(None, 21.5, 22.5, 0.0, NAN, rate=0.25),
                    nextcompound=self.mostly(
                        None, "A4", "", rate=0.5 if lapno < 1 else 0.1
                    ),
                    withdrawn=self.mostly(False, True, rate=0.04),
                    crossed_at=self.mostly(crossed_at, None),
                    received_at=crossed_at
                    + timedelta(
                        seconds=self.mostly(1, 600, 600.000001, 90_000, -4, rate=0.3)
                    ),
                )

    def plans(self, race_id: int, driver_id: int) -> None:
        for plan_no in range(self.pick(0, 2, 5)):
            for stint_no in (1, 4):
                self.add(
                    "stint_plans",
                    race_id=race_id,
                    driver_id=driver_id,
                    plan_no=plan_no,
                    stint_no=stint_no,
                    total_laps=self.mostly(5, 0, -2, 1, rate=0.3),
                    base_pace=self.mostly(90.0, 90.00000001, NAN, 91.0),
                    deg_rate=self.pick(0.1, -0.05),
                    pit_loss=self.pick(22.0, 22.0, None, NAN, 0.0, -3.0),
                )

    def amendments(self) -> None:
        for lap in self.random.sample(
            [lap for lap in self.tables["laps"] if lap["race_id"] % 2], 40
        ):
            for _ in range(self.pick(1, 2, 4)):
                self.add(
                    "lap_amendments",
                    copies=self.mostly(1, 2),
                    amend_id=len(self.tables["lap_amendments"]),
                    issued_at=self.pick(
                        None, START_TIME, START_TIME + timedelta(days=1)
                    ),
                    op=self.pick("U", "U", "D", "D", "u", None),
                    race_id=self.mostly(lap["race_id"], None, 7),
                    lapno=self.mostly(lap["lapno"], None, 99),
                    position=self.mostly(lap["position"], None, 50),
                    driver_id=self.mostly(lap["driver_id"], None, 1),
                    laptime=self.mostly("92.5", *NUMBER_STRINGS),
                    compound=self.pick(lap["compound"], None),
                    tireage=lap["tireage"],
                    pitstopduration=self.pick(None, 23.0, NAN),
                )
