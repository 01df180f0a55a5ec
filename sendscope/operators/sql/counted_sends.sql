-- uses: eligible_sends AS email_send_events, dated_and_classed_sends
SELECT *,
       coalesce(has_human_reply AND NOT has_auto_reply, false) AS human_reply,
       coalesce(has_auto_reply, false) AS auto_reply,
       coalesce(has_opportunity, false) AS opportunity,
       coalesce(is_bounced, false) AS bounced
FROM dated_and_classed_sends
