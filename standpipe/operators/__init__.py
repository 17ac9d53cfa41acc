"""Analyses implemented as DataFrame transformations.

Arguments are named after the records they hold: `visits`, `scores` (water_quality), `sources`
(water_source), `locations`, `tests` (well_pollution), `employees`, `audit` (auditor_report),
`projects` (project_progress), `updates` (project_updates) and `changes` (source_changes).

Unless a docstring says otherwise, ids and grouping keys are compared exactly, nulls form their own
group, known labels are matched case-insensitively, and duplicate rows are not removed.
"""
