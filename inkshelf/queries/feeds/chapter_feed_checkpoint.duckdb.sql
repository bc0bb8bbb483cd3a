SELECT last_pulled_at FROM job_checkpoints WHERE job_name = 'notify_new_chapters'
