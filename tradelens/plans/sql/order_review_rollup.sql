SELECT rr.*, (SELECT max(review_comment_message) FROM r WHERE r.order_id = rr.order_id) AS review_comment_message FROM rr
