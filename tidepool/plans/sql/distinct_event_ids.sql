SELECT DISTINCT uid AS user_pseudo_id FROM ids WHERE valid
