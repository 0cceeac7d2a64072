SELECT event_time, user_id, session_id, financial_id, order_id, product_type,
  floor(0.000001 * epoch_us(order_time - event_time))::BIGINT AS seconds_apart, candidates,
    candidate_rank
FROM order_candidates
