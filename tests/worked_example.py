"""A small invented landing: two meeting exports, one team calendar and four staff rows.

All names, emails and events are made up for the tests.
"""

import datetime as dt
import os

from rollcall.sources.tables import SOURCE_SCHEMAS

MEETING_A = """1. Summary,,,,,,
Meeting title,Intro to SQL,,,,,
Attended participants,4,,,,,
Start time,"6/27/25, 1:00:00 PM",,,,,
End time,"6/27/25, 3:00:00 PM",,,,,
Meeting duration,2h,,,,,
Average attendance time,43m 17s,,,,,
,,,,,,
2. Participants,,,,,,
Name,First Join,Last Leave,In-Meeting Duration,Email,Participant ID (UPN),Role
Ana Pop,"6/27/25, 1:00:00 PM","6/27/25, 2:59:06 PM",1h 59m 6s, Ana@Example.com ,u1,Organizer
Dan Ionescu,"6/27/25, 1:05:00 PM","6/27/25, 1:05:45 PM",45s,dan@example.com,u2,Attendee
Guest,"6/27/25, 1:10:00 PM","6/27/25, 1:20:00 PM",10m,,,Attendee
Mara Stan,unknown,unknown,,mara@example.com,u3,Attendee
"""

MEETING_B = """1. Summary,,,,,,
Meeting title,"Joins, part 2",,,,,
Attended participants,2,,,,,
Start time,"6/29/25, 9:00:00 AM",,,,,
End time,"6/29/25, 11:00:00 AM",,,,,
Meeting duration,2h,,,,,
Average attendance time,1h 15m 5s,,,,,
,,,,,,
2. Participants,,,,,,
Name,First Join,Last Leave,In-Meeting Duration,Email,Participant ID (UPN),Role
ana pop,"6/29/25, 9:00:00 AM","6/29/25, 11:00:00 AM",2h,ana@example.com,u1,Attendee
Mara Stan,"6/29/25, 9:00:00 AM","6/29/25, 9:30:10 AM",30m 10s,mara@example.com,u3,Organizer
"""

TEAM_ICS = """BEGIN:VCALENDAR
BEGIN:VEVENT
DTSTART;TZID=Europe/Bucharest:20250627T090000
DTEND;TZID=Europe/Bucharest:20250627T113000
SUMMARY:Exam: databases
CATEGORIES:UniTask
ATTENDEE;X-KEY=1;CN=Ana Pop;CUTYPE=INDIVIDUAL:mailto:ana@example.com
ATTENDEE;X-KEY=2;CN=Dan Ion
 escu;CUTYPE=INDIVIDUAL:mailto:dan@example.com
END:VEVENT
BEGIN:VEVENT
DTSTART;VALUE=DATE:20250627
DTEND;VALUE=DATE:20250701
SUMMARY:Long weekend
CATEGORIES:leaves
ATTENDEE;X-KEY=1;CN=Ana Pop;CUTYPE=INDIVIDUAL:mailto:ana@example.com
END:VEVENT
BEGIN:VEVENT
DTSTART:20250629T090000Z
DTEND:20250629T100000Z
SUMMARY:One hour in UTC
CATEGORIES:other
ATTENDEE;X-KEY=3;CN=Mara Stan;CUTYPE=INDIVIDUAL:mailto:mara@example.com
END:VEVENT
BEGIN:VEVENT
DTSTART:20250629T140000
DTEND:20250629T142000
SUMMARY:No category
ATTENDEE;X-KEY=4;CN=Radu Marin;CUTYPE=INDIVIDUAL:mailto:radu@example.com
END:VEVENT
BEGIN:VEVENT
DTSTART:20250701T090000
DTEND:20250701T100000
SUMMARY:Organizer only
CATEGORIES:other
ORGANIZER;X-KEY=2;CN=Dan Ionescu;CUTYPE=INDIVIDUAL:mailto:dan@example.com
END:VEVENT
END:VCALENDAR
"""

STAFF = [
    (1, "Ana Pop", "ana@example.com", "Data", "Junior", 3),
    (2, "Dan Ionescu", "dan@example.com", "QA", "Mid", 3),
    (3, "Mara Stan", "mara@example.com", None, "Lead", None),
    (4, "Radu Marin", None, "Data", "Mid", 3),
]

LANDED = dt.datetime(2025, 6, 30, 8, 0, 0)


def write_landing(spark, root: str, crlf: bool = False) -> str:
    """Write the example as landed Parquet tables under root; returns root."""

    def text(s: str) -> str:
        return s.replace("\n", "\r\n") if crlf else s

    rows = {
        "meeting_exports": [("a 2025-06-27 t1.csv", LANDED, text(MEETING_A)),
                            ("b 2025-06-29 t2.csv", LANDED, text(MEETING_B))],
        "calendar_feeds": [("team-calendar-t3.ics", LANDED, text(TEAM_ICS))],
        "staff": STAFF,
        "staff_changes": [],
        "timesheets": [],
        "absences": [],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SOURCE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return root
