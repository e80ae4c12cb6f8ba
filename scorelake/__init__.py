"""scorelake: Spark-native analytics for course score files and group room logs.

The package turns uploaded score rows into Bronze, Silver and Gold tables and
reports on them (grade bands, risk flags, cohort statistics, attendance
effects), and offers event-log jobs for group rooms: role dealing, action
validation, night and day resolution, presence sessions, occupancy and
message fan-out.  Every job is a DataFrame plan that Spark optimises and
distributes; see README.md for the list of jobs.
"""

__version__ = "0.1.0"
