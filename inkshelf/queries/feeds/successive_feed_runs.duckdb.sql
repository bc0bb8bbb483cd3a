SELECT chapter_id, manga_id, pulled_at, run_at, previous_run_at
FROM {{followed_chapters}} JOIN (
    VALUES (TIMESTAMPTZ '2025-04-01 00:00:00+00', TIMESTAMPTZ '2025-05-10 00:00:00+00'),
           (TIMESTAMPTZ '2025-05-10 00:00:00+00', TIMESTAMPTZ '2025-07-01 00:00:00+00')
) AS runs(previous_run_at, run_at) ON pulled_at > previous_run_at AND pulled_at <= run_at
