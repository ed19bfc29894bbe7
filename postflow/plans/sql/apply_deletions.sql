-- Every posts row whose id no deletion notice names.
SELECT * FROM posts WHERE id NOT IN (
  SELECT status_id FROM feed_notices WHERE notice_type = 'deletion' AND status_id IS NOT NULL)
