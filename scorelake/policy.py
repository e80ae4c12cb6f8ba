"""Scoring policy: mark ranges, component weights, grade bands and labels.

The defaults reproduce the course grading rules: three quizzes out of 10, a
midterm out of 30 and a final out of 50 make a total out of 100; the 0-10
grade picks a band, a pass/fail result, a risk flag and a trend against the
previous GPA.  All values are parameters so another course can change them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Inclusive valid range of each mark column (documented upload format).
MARK_RANGES: tuple[tuple[str, float, float], ...] = (
    ("quiz1_marks", 0.0, 10.0),
    ("quiz2_marks", 0.0, 10.0),
    ("quiz3_marks", 0.0, 10.0),
    ("midterm_marks", 0.0, 30.0),
    ("final_marks", 0.0, 50.0),
)

# Grade bands on the 0-10 grade, highest first; the first band whose lower
# bound the grade reaches wins, and the last label applies below all bounds.
# Labels are the exact Vietnamese band names used in the Gold table.
GRADE_BANDS: tuple[tuple[float, str], ...] = (
    (8.5, "A - Xuất sắc"),
    (7.0, "B - Giỏi"),
    (5.5, "C - Khá"),
    (4.0, "D - Trung bình"),
)
LOWEST_BAND = "F - Yếu / Không đạt"

# GPA trend labels: improved, fell, stable.
TREND_UP = "↑ Cải thiện"
TREND_DOWN = "↓ Giảm sút"
TREND_STABLE = "→ Ổn định"

PASS_LABEL = "Pass"
FAIL_LABEL = "Fail"


@dataclass(frozen=True)
class ScorePolicy:
    """All constants of cleaning, scoring and labelling."""

    mark_ranges: tuple[tuple[str, float, float], ...] = MARK_RANGES
    required: tuple[str, ...] = ("student_id", "quiz1_marks", "quiz2_marks",
                                 "quiz3_marks", "midterm_marks", "final_marks")
    quiz_cols: tuple[str, ...] = ("quiz1_marks", "quiz2_marks", "quiz3_marks")
    quiz_max: float = 30.0
    quiz_weight: float = 30.0
    midterm_max: float = 30.0
    midterm_weight: float = 20.0
    final_max: float = 50.0
    final_weight: float = 50.0
    grade_divisor: float = 10.0
    bands: tuple[tuple[float, str], ...] = GRADE_BANDS
    lowest_band: str = LOWEST_BAND
    pass_mark: float = 4.0
    risk_grade_below: float = 5.0
    risk_lectures_below: float = 3.0
    risk_labs_below: float = 2.0
    previous_factor: float = 1.0
    trend_labels: tuple[str, str, str] = field(
        default=(TREND_UP, TREND_DOWN, TREND_STABLE))


DEFAULT_POLICY = ScorePolicy()
