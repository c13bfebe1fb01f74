SELECT group_name, topic, partition_id,
    coalesce(arg_max(from_offset, commit_id), -1) AS replay_offset,
    coalesce(arg_max(until_offset, commit_id), -1) AS continue_offset
FROM (SELECT DISTINCT group_name, topic FROM offset_commits)
JOIN (SELECT DISTINCT topic, partition_id FROM broker_messages) USING (topic)
FULL JOIN offset_commits USING (group_name, topic, partition_id)
GROUP BY ALL
