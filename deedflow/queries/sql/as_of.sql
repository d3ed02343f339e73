-- The time at which the queries run.
SELECT TIMESTAMPTZ '2026-11-15 00:00:00+00'
