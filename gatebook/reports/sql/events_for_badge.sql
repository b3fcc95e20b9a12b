SELECT * FROM swipe_log WHERE badge_id IN ('TEACHER00069', 'BADGE000123')
