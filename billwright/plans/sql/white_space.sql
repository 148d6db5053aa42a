array_to_string(list_transform(
  range(9, 14) || [32, 133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288],
  lambda code: chr(code::INTEGER)), '')
