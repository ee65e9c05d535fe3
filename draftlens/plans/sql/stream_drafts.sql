-- Streaming the lines ends in the same lists as reading them at once.
-- uses: draft_states
SELECT * FROM draft_states
