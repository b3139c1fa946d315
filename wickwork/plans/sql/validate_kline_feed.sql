-- uses: decoded_messages
SELECT msg_id, verdict, symbol FROM decoded_messages
