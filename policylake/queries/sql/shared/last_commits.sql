-- Each group's last commit in each partition.
SELECT * FROM offset_commits
QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, partition_id
  ORDER BY committed_at DESC, committed_offset DESC NULLS LAST) = 1
