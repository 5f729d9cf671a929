"""Configuration of the study whose data the jobs read: cohort rules and battery projects.

These are arguments of the operators; the jobs pass the values below by default.
"""

#: Schools of the study cohort (exact text, including the assessment-site suffix of one school).
COHORT_SCHOOLS = ["青山实验学校", "明湖第二中学", "北岭师大附中(测评点)"]
#: Grade labels of the cohort: an enrolment year starting with 2 followed by the grade character.
COHORT_GRADE = "2.+级"
#: Cohort rules: each names a field, an operator ('in' or 'regexp') and its values; all must hold.
COHORT_RULES = [
    {"field": "school", "operator": "in", "values": COHORT_SCHOOLS},
    {"field": "grade", "operator": "regexp", "values": [COHORT_GRADE]},
]
#: Courses and projects of the assessment battery.
BATTERY_COURSES = r"\A测评课程[A-E]\z"
#: Phrase that marks an assessment site in school names.
SITE_PHRASE = "(测评点)"
#: School that forms the target cohort of the structure report.
TARGET_SCHOOL = "北岭师大附中"

#: Birthday entered for pupils whose own is unknown.
UNKNOWN_BIRTHDAY = "1900-01-01"
